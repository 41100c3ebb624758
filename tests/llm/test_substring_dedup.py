import math
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from signalframe.llm import substring_dedup
from signalframe.llm.substring_dedup import (
    DocumentBlock,
    SketchLayout,
    remove_repeated_windows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window_words=13):
    def get_windows(words):
        return [
            tuple(words[i : i + window_words])
            for i in range(len(words) - window_words + 1)
        ]

    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(get_windows(words)):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                removed_positions.update(range(i, i + window_words))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return in_order(results)


def cleaned(docs, **options):
    rows = remove_repeated_windows(docs, **options).collect()
    return in_order(
        (doc_id, *counts, " ".join(split_words(text))) for doc_id, text, *counts in rows
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"counters_per_byte": 0}, {"block_bytes": 20_000, "stripe_bytes": 30_000}],
    ids=["usual", "saturated", "many blocks"],
)
def test_sketch_has_no_false_negatives(spark, sizes):
    rng = Random(11)
    passages = [generate_text(rng, length) for length in (12, 13, 14, 60, 20_000)]
    texts = [*EDGE_CASE_TEXTS, *passages, passages[-1], "echo " * 40, "echo\n" * 13]
    for _ in range(150):
        parts = [generate_text(rng, rng.randrange(9)), *rng.choices(passages[:-1], k=2)]
        texts.append("\t".join(rng.sample(parts, 3)))
    shared_text = generate_text(rng, 20)
    rows = [
        *enumerate(texts, -9),
        *[(900, shared_text)] * 2,
        (None, shared_text),
        (None, generate_text(rng, 20)),
    ]
    assert cleaned(
        with_conflicting_columns(documents(spark, rows)), **sizes
    ) == brute_force_substring_dedup(rows)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, " Title\n\na\tb c\nThe  end\n"), (3, "A b c")]
    )
    texts = (
        remove_repeated_windows(docs, window_words=3).select("doc_id", "text").collect()
    )
    assert in_order(texts) == [(1, "a b c"), (2, " Title\n\nThe  end\n"), (3, "A b c")]


def test_handles_empty_table_and_null_text(spark):
    assert cleaned(documents(spark, [])) == []
    assert cleaned(documents(spark, [(1, None)])) == [(1, 0, 0, "")]


def test_sketch_has_few_false_positives():
    text = generate_text(Random(12), 20_000)
    layout = SketchLayout(13, 1, round(len(text) * substring_dedup.COUNTERS_PER_BYTE))
    block = DocumentBlock(
        pa.table({"doc_id": [1], "text": [text], "block": [0]}), layout
    )
    estimates = substring_dedup._decode_responses(
        substring_dedup._merge_sketches(block.sketch(), layout)
    )
    assert pc.sum(pc.binary_length(block.claims(estimates)["heads"])).as_py() / 8 < 2000
