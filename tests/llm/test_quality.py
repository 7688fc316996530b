import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd

from slotstar.llm.decision_list import (
    Threshold,
    _find_best_threshold,
    first_match,
    learn_rules,
)
from slotstar.llm.quality import evaluate_quality, learn_quality_rules
from slotstar.llm.queries import quality_report
from slotstar.llm.tables import DOCUMENTS, LABELS
from slotstar.sources.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_extra_columns,
)


def compute_reference_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_statistics_and_fixed_rules_match_brute_force(spark):
    nine_words, eight_words = prose(1, 9), prose(1, 8)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            prose(2, 19),
            prose(2, 20),
            eight_words,
            eight_words,
            "a " * 8,
            "a " * 9,
            "<b>#1</b> & 5% | $*",
        ),
        *(
            f"{nine_words} {prose(3, n_filler_words)} {nine_words}"
            for n_filler_words in (41, 42)
        ),
        f"{prose(1, 7)} x {prose(1, 7)} y",
        "same\nsame \nsame\n \n \nSame\nsame",
        f"{eight_words} {prose(4, 400_000)} {eight_words}",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for doc_id, row in collect_by_id(
        evaluate_quality(documents(spark, enumerate(texts)), [])
    ).items():
        assert tuple(row[column] for column in columns) == compute_reference_quality(
            texts[doc_id]
        )
        assert row.kept == (not row.base_failed) == (row.reason is None)


def test_report_matches_brute_force(spark, larger_dir, corpus):
    report = collect_by_id(quality_report(spark, larger_dir))
    assert {doc_id: row[1:7] for doc_id, row in report.items()} == {
        doc_id: compute_reference_quality(text) for doc_id, text in corpus.items()
    }
    assert not any(row.kept and row.base_failed for row in report.values())


def test_best_threshold_is_first_with_highest_gain():
    for rng in map(np.random.default_rng, range(200)):
        features, is_positive = (
            pd.DataFrame(rng.integers(0, 5, (12, 2)), columns=["a", "b"]),
            rng.permutation(12) < 5,
        )
        features["twin"] = features["a"]
        gains = {}
        for name, above in product(features, (False, True)):
            for threshold in (
                Threshold(name, above, sum(pair) / 2)
                for pair in pairwise(sorted(set(features[name])))
            ):
                covered = is_positive[threshold.holds(features)]
                gains[threshold] = covered.sum() and covered.sum() * math.log2(
                    covered.mean() / is_positive.mean()
                )
        assert _find_best_threshold(features, is_positive) == max(gains, key=gains.get)


def test_learn_rules_recovers_true_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(1)
    train, test = (
        pd.DataFrame(rng.random((4000, 4)), columns=list("abcd")) for _ in range(2)
    )
    y_train, y_test = (
        split.eval("a > 0.7 and b <= 0.4 or c > 0.9").to_numpy()
        for split in (train, test)
    )
    rules = learn_rules(train, y_train ^ (rng.random(4000) < 0.03), min_cover=20)
    assert sorted(
        sorted({threshold.feature for threshold in rule.thresholds}) for rule in rules
    ) == [["a", "b"], ["c"]]

    held_out = inline_table(
        spark, test.to_numpy().tolist(), "a double, b double, c double, d double"
    )
    predictions = held_out.select(
        first_match(rules, {name: held_out[name] for name in "abcd"}).isNotNull()
    ).collect()
    assert np.mean(np.ravel(predictions) == y_test) > 0.99


def test_pure_noise_yields_no_rules():
    rng = np.random.default_rng(2)
    assert (
        learn_rules(
            pd.DataFrame(rng.random((2000, 3))), rng.random(2000) < 0.2, min_cover=10
        )
        == []
    )


def test_learned_rules_generalise_to_held_out_data(spark, data_root):
    docs, labels = (
        table.read(spark, str(data_root / "sf0.1")) for table in (DOCUMENTS, LABELS)
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"), max_examples=1500)
    held_out = (
        evaluate_quality(docs, rules)
        .where("NOT base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_handles_invalid_labels_duplicate_rows_and_column_collisions(spark):
    # Synthetic data: every third document is uppercase and labelled as low quality.
    rows = [(n, prose(n, 60) if n % 3 else prose(n, 60).upper()) for n in range(90)]
    docs = with_extra_columns(
        documents(spark, rows * 2 + [(None, prose(0, 60))]),
        "kept",
        "junk",
        "counts",
        "n_words",
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(60)] * 2 + [
        (0, 1),
        (61, None),
        (None, 0),
        (999, 0),
    ]
    labels = inline_table(spark, label_rows, "doc_id bigint, quality int")
    result = evaluate_quality(docs, learn_quality_rules(docs, labels)).collect()
    assert len(result) == 181
    assert all(row.kept == row.text.islower() and row.junk == "extra" for row in result)

    assert (
        learn_quality_rules(docs, labels.limit(0))
        == learn_quality_rules(docs.limit(0), labels)
        == []
    )
    assert learn_quality_rules(docs, labels.where("quality = 0")) == []
    assert evaluate_quality(docs.limit(0), []).collect() == []
