"""Parsing of POI tags: semicolon-separated ``key=value`` items, possibly mixed with free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tag_pairs(tags: Column | str = "tags") -> Column:
    """Parse tags into an array of trimmed, lower-cased ``(tag_key, tag_value)`` in input order.

    Each item is split at its first ``=``. Items with no ``=``, or with an empty key or value, are
    skipped.
    """

    def parse_item(item: Column) -> Column:
        parts = F.split(item, "=", 2)
        return F.struct(
            F.lower(F.trim(F.get(parts, 0))).alias("tag_key"),
            F.lower(F.trim(F.get(parts, 1))).alias("tag_value"),
        )

    pairs = F.transform(F.split(tags, ";"), parse_item)
    return F.filter(pairs, lambda pair: (pair.tag_key != "") & (pair.tag_value != ""))


def get_tag_values(key: str, tags: Column | str = "tags") -> Column:
    """Return the distinct values for ``key`` in order of first appearance."""
    return F.array_distinct(
        F.filter(parse_tag_pairs(tags), lambda pair: pair.tag_key == key).tag_value
    )


POI_TAGS_SQL = """
SELECT * FROM (
    SELECT poi_id, x, y, item_no,
           lower(trim(left(item, strpos(item, '=') - 1), ' ')) AS tag_key,
           lower(trim(substr(item, strpos(item, '=') + 1), ' ')) AS tag_value
    FROM (SELECT poi_id, x, y, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
          FROM (SELECT DISTINCT poi_id, x, y, string_split(tags, ';') AS items FROM pois))
    WHERE contains(item, '='))
WHERE tag_key <> '' AND tag_value <> ''
"""
