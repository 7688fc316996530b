"""Complex-type literals for query plans."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: object, data_type: str) -> Column:
    """Build one literal from lists and dicts. Spark parses it once; `lit` would cost a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
