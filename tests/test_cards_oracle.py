"""Card-transaction jobs against their reference SQL, on the regular tables and on
the small tables with nulls, repeated rows and repeated keys."""

import pytest
from helpers import assert_same, duck, tables_dir

from rivulet.plans import cards as c

CASES = [
    (c.watchlist_alerts_job, c.WATCHLIST_ALERTS_SQL),
    (c.lost_card_alerts_job, c.LOST_CARD_ALERTS_SQL),
    (c.velocity_alerts_job, c.VELOCITY_ALERTS_SQL),
    (c.city_change_alerts_job, c.CITY_CHANGE_ALERTS_SQL),
    (c.card_fraud_alerts_job, c.CARD_FRAUD_ALERTS_SQL),
    (c.arrival_tumbling_totals_job, c.ARRIVAL_TUMBLING_TOTALS_SQL),
    (c.arrival_sliding_totals_job, c.ARRIVAL_SLIDING_TOTALS_SQL),
    (c.arrival_session_totals_job, c.ARRIVAL_SESSION_TOTALS_SQL),
    (c.amount_parity_split_job, c.AMOUNT_PARITY_SPLIT_SQL),
    (c.late_card_rows_job, c.LATE_CARD_ROWS_SQL),
    (c.delayed_window_amounts_job, c.DELAYED_WINDOW_AMOUNTS_SQL),
    (c.ordered_time_window_counts_job, c.ORDERED_TIME_WINDOW_COUNTS_SQL),
    (c.running_amount_sum_job, c.RUNNING_AMOUNT_SUM_SQL),
    (c.running_amount_min_max_job, c.RUNNING_AMOUNT_MIN_MAX_SQL),
    (c.running_amount_min_max_by_job, c.RUNNING_AMOUNT_MIN_MAX_BY_SQL),
    (c.running_amount_avg_job, c.RUNNING_AMOUNT_AVG_SQL),
    (c.every_fifth_total_job, c.EVERY_FIFTH_TOTAL_SQL),
    (c.chunk_sums_of_five_job, c.CHUNK_SUMS_OF_FIVE_SQL),
    (c.chunk_buffers_of_ten_job, c.CHUNK_BUFFERS_OF_TEN_SQL),
    (c.chunk_min_max_of_ten_job, c.CHUNK_MIN_MAX_OF_TEN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
