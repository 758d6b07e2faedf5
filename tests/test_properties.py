"""Laws that hold for any input lines, checked on generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlens.operators import aliases as A
from playlens.operators import stats as S
from playlens.sources.aliases import valid_alias_pairs
from playlens.sources.plays import parse_play_lines, quarantined_plays, valid_plays
from tests.helpers import line_files

ids = st.integers(min_value=1, max_value=12)
counts = st.integers(min_value=-3, max_value=40)
good_play = st.builds(lambda u, a, c: f"{u} {a} {c}", ids, ids, counts)
# Made-up malformed lines of the kinds the loaders must set aside.
bad_play = st.sampled_from(["", " 1 2 3", "1  2 3", "1 2", "1 2 3 4", "1 2 1.5", "1 2 NULL",
                            "99999999999 2 3", "1 2 3\t", "1 2 3\u00a0"])
play_lines = st.lists(st.one_of(good_play, good_play, bad_play), min_size=1, max_size=40)
alias_lines = st.lists(st.one_of(st.builds(lambda a, b: f"{a}\t{b}", ids, ids),
                                 st.sampled_from(["", "\t5", "\t", "x\t1", "3\t"])), max_size=12)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(plays=play_lines, aliases=alias_lines)
def test_laws(spark, plays, aliases):
    lines = line_files(spark, {"a.txt": plays[: len(plays) // 2], "b.txt": plays[len(plays) // 2:]})
    typed = valid_plays(lines)
    valid_rows = typed.collect()
    bad_rows = quarantined_plays(lines).collect()
    assert len(valid_rows) + len(bad_rows) == len(plays)
    assert {(r.file_name, r.line_no) for r in valid_rows}.isdisjoint(
        {(r.file_name, r.line_no) for r in bad_rows})
    assert parse_play_lines(lines).where("reason IS NULL").count() == len(valid_rows)

    alias_map = A.alias_last_wins(valid_alias_pairs(line_files(spark, {"m.tsv": aliases})))
    resolved = A.resolve_artist_ids(typed, alias_map).collect()
    assert len(resolved) == len(valid_rows)
    assert sum(r.play_count for r in resolved) == sum(r.play_count for r in valid_rows)

    histogram = S.user_total_histogram(typed).collect()
    assert sum(r.n_users for r in histogram) == len({r.user_id for r in valid_rows})
    assert sum(r.total_plays * r.n_users for r in histogram) == sum(r.play_count for r in valid_rows)
