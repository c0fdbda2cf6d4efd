"""Properties that hold for any plays: levels agree, order and partitioning do not matter,
top-k is a prefix of top-(k+1), and encoding then decoding gives the plays back."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.functions import decode
from earshot.operators import ranking, totals
from helpers import messages, play

# Small alphabets so that groups repeat; names include case, space and non-Latin variants.
names = st.one_of(st.none(), st.sampled_from(["Echo", "echo", "Echo ", "Dünen", "Эхо", 'Say "Hi"']))
listeners = st.sampled_from(["31a", "31b", "31c"])
durations = st.one_of(st.none(), st.integers(min_value=0, max_value=3_000_000_000))
plays_strategy = st.lists(st.tuples(listeners, names, names, durations), min_size=1, max_size=40)

SETTINGS = settings(
    max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _plays(spark, rows):
    values = [play(u, "2024-01-01 00:00", a, t, ms) for u, a, t, ms in rows]
    return decode.plays(messages(spark, values))


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


@SETTINGS
@given(rows=plays_strategy)
def test_levels_agree_with_a_brute_force_sum(spark, rows):
    p = _plays(spark, rows)
    tracks = {(r[0], r[1], r[2]): r[3] for r in totals.track_totals(p).collect()}
    expected_tracks: dict = {}
    for u, a, t, ms in rows:
        expected_tracks.setdefault((u, t, a), []).append(ms)
    assert tracks == {k: _sum(v) for k, v in expected_tracks.items()}
    derived = {(r[0], r[1]): r[2] for r in totals.artist_totals_from_tracks(totals.track_totals(p)).collect()}
    direct = {(r[0], r[1]): r[2] for r in totals.artist_totals(p).collect()}
    assert derived == direct
    listeners_direct = dict(totals.listener_totals(p).collect())
    listeners_derived = dict(totals.listener_totals_from_artists(totals.artist_totals(p)).collect())
    assert listeners_direct == listeners_derived


@SETTINGS
@given(rows=plays_strategy, k=st.integers(min_value=1, max_value=6))
def test_top_k_is_a_prefix_and_ignores_partitioning(spark, rows, k):
    p = _plays(spark, rows)
    tt = totals.track_totals(p)
    small = [tuple(r) for r in ranking.top_tracks(tt, k).orderBy("user_id", "rank").collect()]
    bigger = [tuple(r) for r in ranking.top_tracks(tt, k + 1).where(F.col("rank") <= k)
              .orderBy("user_id", "rank").collect()]
    assert small == bigger
    shuffled = totals.track_totals(p.repartition(3).orderBy(F.rand(7)))
    again = [tuple(r) for r in ranking.top_tracks(shuffled, k).orderBy("user_id", "rank").collect()]
    assert again == small


@SETTINGS
@given(rows=plays_strategy)
def test_decode_gives_the_sent_fields_back(spark, rows):
    decoded = decode.decode_plays(messages(spark, [play(u, "2024-01-01 00:00", a, t, ms) for u, a, t, ms in rows]))
    got = Counter((r["user_id"], r["artist_name"], r["track_name"], r["ms_played"]) for r in decoded.collect())
    assert got == Counter(rows)
