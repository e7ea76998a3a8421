import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import (
    documents,
    replace_words,
    normalize_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from txscore.llm import decontamination, queries
from txscore.llm.corpus import read_corpus_table
from txscore.llm.decontamination import (
    ContaminationRule,
    contamination_report,
    drop_contaminated,
    find_contamination,
    local_alignment,
)

BENCHMARK_ITEM = generate_text(100, 40)


def benchmark(spark, rows):
    return documents(spark, rows, "item_id long, text string")


def embed_passage(seed: int, passage: str) -> str:
    return f"{generate_text(seed, 150)} {passage} {generate_text(-seed - 5000, 150)}"


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_local_alignment_matches_smith_waterman(item, passage):
    score, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == brute_force.smith_waterman(item, passage)
        == brute_force.smith_waterman(item, passage[:end])
    )


def test_benchmark_leaks_flags_exactly_the_documents_containing_an_item(spark, medium):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(row.text)
        for row in read_corpus_table(spark, medium, "benchmark").collect()
    ]
    texts = [
        (row.doc_id, normalize(row.text))
        for row in read_corpus_table(spark, medium, "documents").collect()
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, medium), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_edited_copy_scores_match_full_text_alignment(spark):
    words = BENCHMARK_ITEM.split()
    variants = [
        BENCHMARK_ITEM,
        replace_words(BENCHMARK_ITEM, 4),
        " ".join(word for i, word in enumerate(words) if i % 6),
        " ".join(word + " well" * (i % 5 == 0) for i, word in enumerate(words)),
        " ".join(words[25:] + words[:25]),
        f"{replace_words(BENCHMARK_ITEM, 5)} {generate_text(7, 500)} {replace_words(BENCHMARK_ITEM, 9)}",
        " ".join(words[:8]),
        " ".join(reversed(words)),
    ]
    rows = [(n, embed_passage(n, variant)) for n, variant in enumerate(variants)]
    items = [
        (1, BENCHMARK_ITEM),
        *((n, generate_text(n + 200, 30)) for n in range(2, 8)),
    ]
    expected_scores = [
        (n, 1, brute_force.smith_waterman(words, text.split())) for n, text in rows
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=500
    )
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "score")
        == expected_scores[:6]
    )
    assert all(
        score < ContaminationRule().required_score(len(words))
        for *_, score in expected_scores[6:]
    )


def test_detects_item_present_in_most_documents(spark):
    rows = [
        (n, replace_words(BENCHMARK_ITEM, 5) if n % 4 else generate_text(n + 1000, 40))
        for n in range(400)
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "score") == [
        (n, "extra") for n in range(0, 400, 4)
    ]


def test_handles_edge_case_documents_and_items(spark):
    uppercased = BENCHMARK_ITEM.upper().replace(" ", "!! ")
    cjk_text = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    halves = BENCHMARK_ITEM.split()[:19], BENCHMARK_ITEM.split()[21:]
    rows = (
        edge_case_rows()
        + [(1, f"😀 {uppercased} 😀"), (2, f"詩曰{cjk_text}也")]
        + [(3, " ".join(half)) for half in halves]
    )
    items = [
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (8, BENCHMARK_ITEM),
        (None, cjk_text),
        (5, None),
        (6, ""),
        (7, "One"),
    ]
    report_df = contamination_report(
        documents(spark, rows).coalesce(1), benchmark(spark, items)
    )
    assert collect_sorted_tuples(report_df, "doc_id") == sorted(
        (doc_id,) for doc_id, _ in normalize_rows(rows)
    )
    assert collect_sorted_tuples(
        report_df.filter("contaminated").drop("contaminated")
    ) == [
        (1, 2, 8, 1.0, 2, 2 + len(uppercased), 1),
        (2, 1, None, 1.0, 2, 2 + len(cjk_text), 1),
    ]
    assert collect_sorted_tuples(
        decontamination.find_uncheckable_items(benchmark(spark, items))
    ) == [(7, "One")]


def test_short_item_requires_exact_match(spark):
    item = "which planet has most moons"
    rows = [
        (1, embed_passage(1, item.title())),
        (2, embed_passage(2, item.replace("moons", "rings"))),
    ]
    assert collect_sorted_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, [(5, item)])),
        "doc_id",
        "similarity",
    ) == [(1, 1)]


def test_phrase_shared_by_many_items_does_not_seed_alignment(spark, monkeypatch):
    def spy_seeded_passages(*args):
        passages = list(original_seeded_passages(*args))
        alignment_count.add(len(passages))
        return passages

    phrase = "which of the following statements is correct"
    original_seeded_passages = decontamination._seeded_passages
    alignment_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(decontamination, "_seeded_passages", spy_seeded_passages)
    items = [
        (n, f"{phrase} " + " ".join(f"w{n}x{i}" for i in range(12))) for n in range(500)
    ]
    items += [(500 + n, BENCHMARK_ITEM) for n in range(20)]
    rows = [(n, f"{phrase} in text {n}") for n in range(300)] + [
        (300, items[7][1]),
        (301, BENCHMARK_ITEM),
    ]
    actual = collect_sorted_tuples(
        find_contamination(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_id",
    )
    assert (
        actual == [(300, 7), *((301, 500 + n) for n in range(20))]
        and alignment_count.value == 21
    )


def test_seeded_alignment_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [(n, generate_text(n + 300, 20 + n)) for n in range(20)]

    def make_noisy_copy(n: int) -> str:
        words = (
            "xyz" if rng.random() < 0.1 * (n % 5) else word
            for word in items[n // 5][1].split()
        )
        return f"{generate_text(n, 15)} {' '.join(words)} {generate_text(-n - 900, 15)}"

    rows = [(n, make_noisy_copy(n)) for n in range(100)]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in rows
        for item_id, item in items
        if (score := brute_force.smith_waterman(item.split(), text.split()))
        >= ContaminationRule().required_score(20 + item_id)
    }
    actual = set(
        collect_sorted_tuples(
            find_contamination(documents(spark, rows), benchmark(spark, items)),
            "doc_id",
            "item_id",
            "score",
        )
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 60


def test_handles_empty_tables(spark):
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
