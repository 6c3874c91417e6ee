import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelwright.llm.jobs import document_mix, document_packing
from panelwright.llm.sequence_packing import pack_documents
from panelwright.llm.source_mixing import mixed_documents, plan_mix, schedule_pieces, target_sizes
from panelwright.llm.words import WORD_PATTERN, word_count
from tests.llm.samples import frame, odd_documents


def documents(spark, n=400):
    """Documents made up for the test; half of them from one source, some longer than a bin."""
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.choice([5, 30, 60, 250]) + [str(rng.randrange(300))]), None,
             rng.choice(["hot", "hot", "b", None]), None, None, None, None) for i in range(n)]
    return frame(spark, rows), {r[0]: r for r in rows}


def test_excess_over_a_limit_goes_to_the_others():
    assert target_sizes([10, 100, 100], [5, 2, 1], 150, 2) == [20.0, pytest.approx(130 * 2 / 3), pytest.approx(130 / 3)]
    assert target_sizes([], [], 0, 2) == []
    assert sum(target_sizes([1, 2, 3], [5, 2, 1], 12, 2)) == 12


def test_sources_meet_their_targets(spark):
    docs, rows = documents(spark)
    plan = plan_mix(docs).collect()
    taken, target, size = Counter(), {}, {}
    for r in plan:
        words = sum(d.words for d in r.draws)
        assert words <= 2 * r.size and all(0 <= d.position <= 1 for d in r.draws)
        source = rows[r.doc_id][3]
        taken[source] += words
        target[source], size[source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs.repartition(7)).collect()))


def test_positions_follow_the_schedule(spark):
    docs, _ = documents(spark, 2000)
    rising = (((0.0, 0.0), (1.0, 1.0)),)
    position = [d.position for r in plan_mix(docs, schedules=rising).collect() for d in r.draws]
    early = sum(p < 0.5 for p in position) / len(position)
    assert abs(early - 0.25) < 0.05  # a weight growing from 0 leaves a quarter for the first half
    assert [round(p[0], 9) for p in schedule_pieces(((0, 1), (0.5, 1), (1, 1)))] == [0, 0.5]


def test_the_job_writes_the_mix_in_training_order(spark, tables_dir):
    docs, _ = documents(spark)
    docs.write.parquet(f"{tables_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_mix(spark, tables_dir).collect()}
    plan = {r.doc_id: r.draws for r in plan_mix(docs).collect()}
    assert {i: r.taken for i, r in found.items()} == {i: sum(d.words for d in draws) for i, draws in plan.items()}
    order = sorted((d.position, i) for i, draws in plan.items() for d in draws)
    placed = {place: i for i, r in found.items() for place in r.places}
    assert [placed[k] for k in range(len(order))] == [i for _, i in order]


def test_mix_returns_whole_rows(spark):
    docs = frame(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {r[0] for r in odd_documents()}
    assert mixed_documents(frame(spark, [])).count() == 0


def check_packing(packed, rows, capacity, per_source):
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.start_word, r.n_words))
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    for i, found in pieces.items():
        at = 0
        for start, n in sorted(found):
            assert start == at
            at += n
        assert at == len((rows[i][1] or "").split())
    assert set(pieces) == set(rows)
    for found in bins.values():
        assert sum(r.n_words for r in found) <= capacity
        assert sorted(r.place for r in found) == list(range(len(found)))
        assert len({rows[r.doc_id][1] for r in found}) == len(found)
        assert max(Counter(rows[r.doc_id][3] for r in found).values()) <= per_source
    return len(bins)


def test_packing_is_whole_tight_and_free_of_conflicts(spark):
    docs, rows = documents(spark)
    n = check_packing(pack_documents(docs, 200, 8).collect(), rows, 200, 8)
    assert n <= 1.1 * sum(len(r[1].split()) for r in rows.values()) / 200 + 1


def test_packing_in_order_of_training(spark, monkeypatch):
    monkeypatch.setattr("panelwright.llm.sequence_packing.GROUP_ROWS", 100)
    docs, rows = documents(spark)
    packed = pack_documents(docs, 200, 8, order="doc_id").collect()
    check_packing(packed, rows, 200, 8)
    bins = [[r.bin_id for r in packed if r.doc_id // 100 == k] for k in range(4)]
    assert all(max(a) < min(b) for a, b in zip(bins, bins[1:]))


def test_packing_odd_documents(spark):
    packed = pack_documents(frame(spark)).collect()
    assert sum(r.n_words for r in packed) == sum(len((r[1] or "").encode().split()) for r in odd_documents())
    assert sum(r.bin_id is None for r in packed) == 4
    assert pack_documents(frame(spark, [])).count() == 0


def test_near_copies_are_in_different_sequences(spark, tables_dir):
    """Texts made up for the test, with one word changed."""
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:-1] + [f"end{i}"]), None, f"s{i}", None, None, None, None) for i in range(3)]
    frame(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    assert len({r.bin_id for r in document_packing(spark, tables_dir).collect()}) == 3


def test_words_are_counted_within_each_text(spark):
    rows = frame(spark).select("text", word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows] == [len(re.findall(WORD_PATTERN, r.text or "")) for r in rows]
