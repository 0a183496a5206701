"""Change-data capture of the payments table: decoding the row-change feed,
rebuilding the table by primary key, stamping updates, recording amount
changes, reading row images across a schema change, and turning updates into
partial document patches.

Each change is a JSON envelope ``{before, after, source, op, ts_ms}``; ``op``
is ``r`` (snapshot), ``c``, ``u`` or ``d``; ``source.lsn`` orders changes and
is unique per change, so re-sent copies collapse on it. A null value is a
tombstone that follows a delete and carries no change.

Scale notes: copies are removed on ``lsn`` with a partial aggregation; the
last change per key is a ``max`` over ``(lsn, …)``, also partial, so a hot user
or key never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import MONEY, epoch_instant
from rivulet.operators.documents import as_variant, patch_documents, source_json
from rivulet.schemas import CHANGE_ENVELOPE, CHANGE_ROW_FIELDS
from rivulet.session import use_utc
from rivulet.sources.tables import ensure_parallel, read_table

IMAGE_COLUMNS = [name for name, _ in CHANGE_ROW_FIELDS]


def _typed_image(image: str) -> list:
    """The fifteen image fields with their table types: epoch microseconds to
    timestamps, the decimal text to DECIMAL(18,2)."""
    out = []
    for name, _ in CHANGE_ROW_FIELDS:
        c = F.col(f"{image}.{name}")
        if name in ("timestamp", "modified_at"):
            c = epoch_instant(c, 1_000_000)
        elif name == "amount":
            c = c.try_cast(MONEY)
        out.append(c.alias(name))
    return out


def decode_changes(feed: DataFrame) -> DataFrame:
    """One row per distinct change (``lsn``): op, key, source time and both images."""
    envelope = F.from_json("value", CHANGE_ENVELOPE)
    key = F.get_json_object("key", "$.transaction_id")
    decoded = feed.where(F.col("value").isNotNull()).select(
        "partition", "offset", key.alias("transaction_id"), envelope.alias("e")
    ).where(F.col("e.source.lsn").isNotNull())
    changes = decoded.select(
        F.col("e.source.lsn").alias("lsn"), F.col("e.op").alias("op"), "transaction_id",
        epoch_instant(F.col("e.source.ts_ms"), 1_000).alias("source_ts"),
        F.col("e.before").alias("before"), F.col("e.after").alias("after"),
    )
    return changes.dropDuplicates(["lsn"])


def change_state(changes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The last change per key, deletes included: ``(transaction_id, lsn, op, after)``.

    Passing the state of an earlier run merges a new batch of changes into it.
    Deleted keys stay in the state as tombstones with their ``lsn``, so a
    replayed older insert cannot bring a deleted row back, and applying a batch
    twice gives the same state."""
    rows = changes.select("transaction_id", "lsn", "op", "after")
    if previous is not None:
        rows = rows.unionByName(previous.select("transaction_id", "lsn", "op", "after"))
    last = rows.groupBy("transaction_id").agg(F.max(F.struct("lsn", "op", "after")).alias("l"))
    return last.select("transaction_id", "l.lsn", "l.op", "l.after")


def table_from_state(state: DataFrame) -> DataFrame:
    """The captured table: every key whose last change is not a delete, as its after image."""
    return state.where(F.col("op") != "d").select(*_typed_image("after"))


def apply_changes(changes: DataFrame) -> DataFrame:
    """The table the feed leaves: per key the change with the highest ``lsn``; a
    delete removes the key, anything else sets the row to the after image."""
    return table_from_state(change_state(changes))


def apply_change_batch(spark: SparkSession, changes: DataFrame, root: str, run: int) -> DataFrame:
    """Merge a batch of decoded changes into the state kept under ``root`` and write
    the new state as ``root/state=<run>`` (the previous run's state is read, never
    modified). Returns the table as of this run."""
    base = root.rstrip("/")
    previous = spark.read.parquet(f"{base}/state={run - 1}") if run > 0 else None
    state = change_state(changes, previous)
    state.write.mode("errorifexists").parquet(f"{base}/state={run}")
    return table_from_state(spark.read.parquet(f"{base}/state={run}"))


def stamp_updates(changes: DataFrame, user: str = "postgres") -> DataFrame:
    """Updates get ``modified_by`` and ``modified_at`` (the change's source time);
    inserts, snapshots and deletes stay unstamped."""
    is_update = F.col("op") == "u"
    return changes.select(
        "lsn", "op", "transaction_id",
        F.when(is_update, F.lit(user)).alias("modified_by"),
        F.when(is_update, F.col("source_ts")).alias("modified_at"),
    )


def column_changes(changes: DataFrame, user: str = "postgres") -> DataFrame:
    """For every update: old and new amount, whether they differ (null-safe), and a
    change-information JSON object with user, time and, if changed, the amounts."""
    updates = changes.where(F.col("op") == "u")
    old = F.col("before.amount").try_cast(MONEY)
    new = F.col("after.amount").try_cast(MONEY)
    changed = ~old.eqNullSafe(new)
    stamp = F.date_format("source_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    info = F.when(
        changed,
        F.to_json(F.struct(F.lit(user).alias("modified_by"), stamp.alias("modified_at"),
                           F.struct(old.alias("old"), new.alias("new")).alias("amount")),
                  {"ignoreNullFields": "false"}),
    ).otherwise(F.to_json(F.struct(F.lit(user).alias("modified_by"), stamp.alias("modified_at"))))
    return updates.select("lsn", "transaction_id", old.alias("old_amount"), new.alias("new_amount"),
                          changed.alias("amount_changed"), info.alias("change_info"))


def union_evolved(changes: DataFrame) -> DataFrame:
    """All after images as one table; images from before the columns were added
    read null in them."""
    return changes.where(F.col("after").isNotNull()).select("lsn", *_typed_image("after"))


HISTORY_COLUMNS = [c for c in IMAGE_COLUMNS if c not in ("transaction_id", "modified_by", "modified_at", "change_info")]


def payment_history(changes: DataFrame) -> DataFrame:
    """Every version of every payment with the time span in which it held: from its
    change to the payment's next one, deletes included. The current version has no end.

    The changes of one payment are ordered in one task; they are few, since a hot user
    has many payments rather than one with many changes."""
    following = F.lead("source_ts").over(Window.partitionBy("transaction_id").orderBy("lsn"))
    versions = changes.withColumn("_next", following).where(F.col("op").isin("r", "c", "u"))
    fields = versions.select("lsn", "op", "transaction_id", F.col("source_ts").alias("valid_from"),
                             F.col("_next").alias("valid_to"), F.struct(*_typed_image("after")).alias("_image"))
    return fields.select("transaction_id", "lsn", "op", "valid_from", "valid_to",
                         *[F.col(f"_image.{c}").alias(c) for c in HISTORY_COLUMNS])


def day_end_totals(changes: DataFrame) -> DataFrame:
    """Number and total amount of the payments per currency, as the table stood after each day with changes.

    Each day adds the payments that its changes leave and takes out those that they
    replace; the totals are running sums of that, over days and currencies only."""
    of_day = changes.groupBy("transaction_id", F.to_date("source_ts").alias("day")).agg(F.max(F.struct("lsn", "op", "after")).alias("last"))
    days = Window.partitionBy("transaction_id").orderBy("day")
    moves = of_day.select(
        "transaction_id", "day",
        F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("last").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("now"),
    )
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")))
    images = moves.select("day", F.explode(signed).alias("m")).where("m.r IS NOT NULL AND m.r.op != 'd'").select("day", "m.sign", F.col("m.r.after").alias("after"))
    amounts = images.select("day", "sign", F.struct(*_typed_image("after")).alias("image")).select("day", "sign", "image.currency", "image.amount")
    moved = amounts.groupBy("day", "currency").agg(
        F.sum("sign").alias("payments"), F.sum(F.col("sign") * F.col("amount")).alias("amount"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("known"))
    # Days on which a currency didn't change still have their totals.
    seen = of_day.select("day").distinct()
    first = moved.groupBy("currency").agg(F.min("day").alias("day"))
    still = first.select(F.explode(F.sequence("day", seen.agg(F.max("day")).scalar())).alias("day"), "currency").join(seen, "day", "left_semi")
    steps = moved.unionByName(still, allowMissingColumns=True).groupBy("currency", "day").agg(*[F.sum(c).alias(c) for c in ("payments", "amount", "known")])
    so_far = Window.partitionBy("currency").orderBy("day")
    totals = steps.select("day", "currency", *[F.sum(c).over(so_far).alias(c) for c in ("payments", "amount", "known")])
    return totals.where("payments > 0").select(
        "day", "currency", F.col("payments").alias("payment_count"), F.when(F.col("known") > 0, F.col("amount")).cast(MONEY).alias("total_amount"))


def first_images(changes: DataFrame) -> DataFrame:
    """The first row image of every key (its snapshot or insert), as a stored
    document ``(doc_id, seq, version, fields)``."""
    images = changes.where(F.col("after").isNotNull()).select(
        F.col("transaction_id").alias("doc_id"), F.col("lsn").alias("seq"),
        F.array(*[F.struct(F.lit(name).alias("key"), as_variant(F.col(f"after.{name}")).alias("value"))
                  for name in IMAGE_COLUMNS]).alias("fields"),
    )
    first = images.groupBy("doc_id").agg(F.min_by("fields", "seq").alias("fields"), F.min("seq").alias("seq"))
    return first.select("doc_id", "seq", F.lit(1).cast("long").alias("version"), "fields")


def update_patches(changes: DataFrame) -> DataFrame:
    """Each update as a partial document: only the top-level fields whose value
    changed (null-safe), keyed by ``transaction_id`` and ordered by ``lsn``."""
    updates = changes.where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
    entries = F.filter(
        F.array(*[
            F.struct(F.lit(name).alias("key"), as_variant(F.col(f"after.{name}")).alias("value"),
                     (~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))).alias("changed"))
            for name in IMAGE_COLUMNS
        ]),
        lambda e: e["changed"],
    )
    return updates.select(F.col("transaction_id").alias("doc_id"), F.col("lsn").alias("seq"),
                          F.transform(entries, lambda e: F.struct(e["key"].alias("key"),
                                                                  e["value"].alias("value"))).alias("fields"))


def since_last_insert(changes: DataFrame) -> DataFrame:
    """The changes that make up the stored documents: an insert replaces the whole
    document, and a key whose last delete came after its last insert has none."""
    inserted, deleted = F.col("op").isin("c", "r"), F.col("op") == "d"
    ends = changes.groupBy("transaction_id").agg(
        F.coalesce(F.max(F.when(inserted, F.col("lsn"))), F.min("lsn")).alias("_born"),
        F.max(F.when(deleted, F.col("lsn"))).alias("_died"),
    ).where(F.col("_died").isNull() | (F.col("_died") < F.col("_born")))
    return changes.join(ends, "transaction_id").where(F.col("lsn") >= F.col("_born")).select(changes.columns)


def patched_images(changes: DataFrame) -> DataFrame:
    """Every living key's last inserted image with its later updates applied as partial patches."""
    changes = since_last_insert(changes)
    docs, _ = patch_documents(first_images(changes), update_patches(changes))
    return docs.select("doc_id", "version", source_json(F.col("fields")).alias("source"))


# ---------------------------------------------------------------- jobs over the tables

def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_changes(ensure_parallel(read_table(spark, tables_dir, "txn_changes")))


def decode_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct change: lsn, op, key, source time and both images."""
    return _changes(spark, tables_dir)


def apply_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table rebuilt from its change feed."""
    return apply_changes(_changes(spark, tables_dir))


def payment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every payment with its time span."""
    return payment_history(_changes(spark, tables_dir))


def payment_day_end_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and their total per currency at the end of each day."""
    return day_end_totals(_changes(spark, tables_dir))


def stamp_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change with updates stamped by user and time."""
    return stamp_updates(_changes(spark, tables_dir))


def column_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount changes of every update, with a change-information object."""
    return column_changes(_changes(spark, tables_dir))


def patch_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row images patched with every update's changed fields."""
    return patched_images(_changes(spark, tables_dir))


def union_evolved_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All after images as one table across the added columns."""
    return union_evolved(_changes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DECODED = """
c AS (SELECT json_extract_string(key, '$.transaction_id') AS transaction_id, value::JSON AS v
      FROM txn_changes WHERE value IS NOT NULL AND json_valid(value)),
d AS (SELECT TRY_CAST(v->'source'->>'lsn' AS BIGINT) AS lsn, v->>'op' AS op, transaction_id,
             make_timestamptz(TRY_CAST(v->'source'->>'ts_ms' AS BIGINT) * 1000) AS source_ts,
             v->'before' AS b, v->'after' AS a FROM c),
ch AS (SELECT * FROM d WHERE lsn IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lsn) = 1)"""


def _image(alias: str) -> str:
    parts = []
    for name, _ in CHANGE_ROW_FIELDS:
        if name in ("timestamp", "modified_at"):
            parts.append(f"make_timestamptz(TRY_CAST({alias}->>'{name}' AS BIGINT)) AS \"{name}\"")
        elif name == "amount":
            parts.append(f"TRY_CAST({alias}->>'amount' AS DECIMAL(18,2)) AS amount")
        else:
            parts.append(f"{alias}->>'{name}' AS \"{name}\"")
    return ", ".join(parts)


APPLY_CHANGES_SQL = f"""
WITH {_DECODED},
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lsn DESC) = 1)
SELECT {_image('a')} FROM last WHERE op <> 'd'
"""

PAYMENT_HISTORY_SQL = f"""
WITH {_DECODED},
n AS (SELECT *, lead(source_ts) OVER (PARTITION BY transaction_id ORDER BY lsn) AS valid_to FROM ch)
SELECT n.transaction_id, lsn, op, source_ts AS valid_from, valid_to, i.* EXCLUDE (transaction_id, modified_by, modified_at, change_info, l)
FROM n JOIN (SELECT lsn AS l, {_image('a')} FROM ch) i ON i.l = n.lsn WHERE op IN ('r', 'c', 'u')
"""

PAYMENT_DAY_END_TOTALS_SQL = f"""
WITH {_DECODED},
days AS (SELECT DISTINCT (source_ts AT TIME ZONE 'UTC')::DATE AS day FROM ch),
stood AS (SELECT day, transaction_id, op, a FROM days JOIN ch ON (source_ts AT TIME ZONE 'UTC')::DATE <= day
          QUALIFY row_number() OVER (PARTITION BY day, transaction_id ORDER BY lsn DESC) = 1)
SELECT day, a->>'currency' AS currency, count(*) AS payment_count,
       sum(TRY_CAST(a->>'amount' AS DECIMAL(18,2)))::DECIMAL(18,2) AS total_amount
FROM stood WHERE op <> 'd' GROUP BY ALL
"""

STAMP_UPDATES_SQL = f"""
WITH {_DECODED}
SELECT lsn, op, transaction_id, CASE WHEN op = 'u' THEN 'postgres' END AS modified_by,
       CASE WHEN op = 'u' THEN source_ts END AS modified_at FROM ch
"""

COLUMN_CHANGES_COLUMNS_SQL = f"""
WITH {_DECODED},
u AS (SELECT lsn, transaction_id, TRY_CAST(b->>'amount' AS DECIMAL(18,2)) AS old_amount,
             TRY_CAST(a->>'amount' AS DECIMAL(18,2)) AS new_amount FROM ch WHERE op = 'u')
SELECT lsn, transaction_id, old_amount, new_amount, old_amount IS DISTINCT FROM new_amount AS amount_changed FROM u
"""

UNION_EVOLVED_SQL = f"""
WITH {_DECODED}
SELECT lsn, {_image('a')} FROM ch WHERE a IS NOT NULL AND json_type(a) = 'OBJECT'
"""
