"""Field inventory and products bought together."""

import json

from helpers import assert_same, duck, tables_dir

from rivulet.plans import catalogue

TYPES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def walk(value, path=""):
    for name, inner in value.items():
        yield path + name, TYPES.get(type(inner), "number")
        if isinstance(inner, dict):
            yield from walk(inner, f"{path}{name}.")


def test_bought_together(spark):
    for name in ("odd", "sf0.01"):
        assert_same(catalogue.bought_together_job(spark, tables_dir(name)), duck(tables_dir(name)), catalogue.BOUGHT_TOGETHER_SQL)
