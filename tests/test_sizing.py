"""Size-checked broadcasting: the same join either way, broadcast only under the bound."""

from playlens.operators.aliases import resolve_artist_ids
from playlens.operators.sizing import broadcast_if_small
from playlens.sources.plays import valid_plays
from tests.helpers import line_table


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_under_and_over_the_bound(spark):
    # Made-up alias map and plays.
    alias_map = spark.createDataFrame([(11, 10), (12, 11), (13, 14)], "alias_id INT, canonical_id INT")
    plays = valid_plays(line_table(spark, ["1 11 5", "1 12 3", "2 13 2", "2 99 1"]))
    small = resolve_artist_ids(plays, alias_map, max_broadcast_rows=10)
    large = resolve_artist_ids(plays, alias_map, max_broadcast_rows=2)

    def as_rows(df):
        return sorted((r.line_no, r.artist_id) for r in df.collect())

    assert as_rows(small) == as_rows(large) == [(1, 10), (2, 11), (3, 14), (4, 99)]
    assert _hinted(small) and not _hinted(large)
    assert broadcast_if_small(alias_map, 2) is alias_map
