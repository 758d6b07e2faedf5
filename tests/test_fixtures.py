"""Hand-made line fixtures with values worked out by hand."""

import pytest
from playlens.operators import aliases as A
from playlens.operators import stats as S
from playlens.sources.aliases import parse_alias_lines, valid_alias_pairs
from playlens.sources.plays import parse_play_lines, valid_plays
from tests.helpers import line_files, line_table

# Made-up play and alias lines; the expected values below are worked out by hand.
PLAYS = ["1 10 5", "1 11 3", "2 10 2", "2 12 6", "3 13 1", "3 13 7", "4 14 20", "5 10 9", "5 15 11"]
ALIASES = ["11\t10", "12\t11", "\t99", "", "13\t10", "13\t14", "15\t15\textra"]


def test_alias_map_last_line_wins_one_hop(spark):
    pairs = valid_alias_pairs(line_table(spark, ALIASES))
    mapping = {r.alias_id: r.canonical_id for r in A.alias_last_wins(pairs).collect()}
    assert mapping == {11: 10, 12: 11, 13: 14, 15: 15}
    plays = valid_plays(line_table(spark, PLAYS))
    ratings = A.ratings_from_plays(plays, A.alias_last_wins(pairs)).orderBy("line_no").collect()
    assert [(r.user_id, r.artist_id, r.rating) for r in ratings] == [
        (1, 10, 5.0), (1, 10, 3.0), (2, 10, 2.0), (2, 11, 6.0), (3, 14, 1.0), (3, 14, 7.0),
        (4, 14, 20.0), (5, 10, 9.0), (5, 15, 11.0)]


def test_later_file_wins_whatever_the_direction(spark):
    lines = line_files(spark, {"a.tsv": ["1\t5", "2\t5"], "b.tsv": ["1\t3", "2\t9", "1\t3"]})
    mapping = {r.alias_id: r.canonical_id for r in A.alias_last_wins(valid_alias_pairs(lines)).collect()}
    assert mapping == {1: 3, 2: 9}


def test_play_statistics(spark):
    plays = valid_plays(line_table(spark, PLAYS))
    summary = S.play_count_summary(plays).first()
    assert summary.n == 9 and summary.total == 64
    assert summary.var_pop == pytest.approx(30.098765, abs=1e-6)
    assert summary.stddev_samp == pytest.approx(5.819030, abs=1e-6)
    hist = {r.total_plays: r.n_users for r in S.user_total_histogram(plays).collect()}
    assert hist == {8.0: 3, 20.0: 2}
    assert S.mean_frequency(S.user_total_histogram(plays)).first()[0] == 2.5
    assert S.mean_plays_per_pair(plays).first()[0] == pytest.approx(64 / 8)
    top = S.top_users(plays, 1).first()
    assert (top.user_id, top.total_plays, top.pos) == (4, 20.0, 1)
    positions = S.histogram_frequencies_desc(S.user_total_histogram(plays)).orderBy("pos").collect()
    assert [(r.pos, r.n_users) for r in positions] == [(1, 3), (2, 2)]


def test_play_line_validity(spark):
    accepted = ["1 2 3 ", "1 2 0", "1 2 -3", "+7 2 3", "007 2 3"]
    rejected = [" 1 2 3", "1  2 3", "", "1 2", "1 2 1.5", "2147483648 2 3", "1 2 3\t",
                "1 2 3 4", "1 2 NULL", "1 2 3\u00a0"]
    parsed = parse_play_lines(line_table(spark, accepted + rejected)).orderBy("line_no").collect()
    assert [r.reason is None for r in parsed] == [True] * len(accepted) + [False] * len(rejected)
    assert parsed[4].user_id == 7 and parsed[2].play_count == -3.0


def test_alias_line_validity(spark):
    lines = ["", "\t5", "\t", "5", "5\t", "x\t5", " 5\t6", "5\t6\u00a0", "5\t6\tmerged", "-5\t+6"]
    parsed = parse_alias_lines(line_table(spark, lines)).orderBy("line_no").collect()
    kinds = ["dropped" if r.blank_key else ("valid" if r.reason is None else "bad") for r in parsed]
    assert kinds == ["dropped"] * 3 + ["bad"] * 5 + ["valid"] * 2
    assert (parsed[9].alias_id, parsed[9].canonical_id) == (-5, 6)
    # "full.tsv" sorts after "delta.tsv", so its line is the newer one.


def test_extra_integer_fields_only_when_asked(spark):
    lines = line_table(spark, ["1 2 3 4", "1 2 3", "1 2 3 x", "1 2 3 4 "])
    assert valid_plays(lines).count() == 1
    extra = valid_plays(lines, extra_fields=True).orderBy("line_no").collect()
    assert [(r.line_no, r.user_id, r.artist_id, r.play_count) for r in extra] == [
        (1, 1, 2, 3.0), (2, 1, 2, 3.0), (4, 1, 2, 3.0)]


def test_projection_keeps_duplicates(spark):
    plays = valid_plays(line_table(spark, PLAYS))
    assert S.project_play_columns(plays, "user_id", "play_count").count() == len(PLAYS)
