"""Tests for model persistence and batch scoring of incoming birth records. The input records are synthetic."""

import math

import pytest

from slotstar import cli
from slotstar.jobs.imports import csv_tables_import
from slotstar.jobs.scoring import home_birth_model_deployment, home_birth_scoring
from slotstar.models import births
from slotstar.models.logistic import LogisticModel
from slotstar.models.storage import Classifiers
from slotstar.models.terms import DummyEncoding
from slotstar.models.tree import Node
from slotstar.plans import studies
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import CSV_FILES
from tests.support import assert_same_rows, collect_sorted_rows, write_table

LEVELS = {
    "pari": ["multi", "primi"],
    "age_cat": ["a|b"],
    "etni": ["Dutch"],
    "urban": ["city", "dorpje é"],
}
MODELS = Classifiers(
    LogisticModel(
        DummyEncoding(LEVELS),
        {"intercept": -math.log(3), "pari=primi": math.log(9)},
        {},
        0.1,
        1 / 3,
    ),
    {1: Node(30, 30, "urban", ("dorpje é",)), 2: Node(20, 10), 3: Node(10, 20)},
)


def test_saved_models_round_trip_and_overwrite_previous_models(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(ValueError, match="No trained models"):
        Classifiers.load(folder)
    for models in (MODELS._replace(tree={1: Node(0, 0)}), MODELS):
        models.save(folder)
        assert Classifiers.load(folder) == models


def test_scoring_requires_only_saved_models_and_input_files(spark, tmp_path):
    records = [
        "birth_id,parity,age_cat,etnicity,urban,child_birth",
        *["1,2,a|b,Dutch,dorpje é,in hospital"] * 2,
        f'2,1,a|b,Dutch,city,"{births.HOME_BIRTH}"',
        "3,2,a|b,Dutch,City,",
        "4,1,a|b,other,dorpje é,",
        "5,NA,a|b,Dutch,city,",
        "six,1,a|b,Dutch,city,",
    ]
    csv_file = {
        "file_name": "new",
        "kind": "births",
        "file_bytes": "\n".join(records).encode(),
    }
    write_table(tmp_path, CSV_FILES, [csv_file])
    model_dir = OutputFolder(spark, tmp_path / "trained")
    output = OutputFolder(spark, tmp_path / "out")
    MODELS.save(model_dir)
    cli.main(
        [
            "home_birth_scoring",
            "--input",
            str(tmp_path),
            "--model-dir",
            model_dir.root,
            "--output",
            output.root,
        ]
    )
    expected = [
        *[(1, False, 0.75, "home", "home")] * 2,
        (2, False, 0.25, "not_home", "not_home"),
        (3, True, 0.75, "home", "not_home"),
        (4, True, 0.25, "not_home", "home"),
        (5, None, None, None, None),
    ]
    assert_same_rows(
        home_birth_scoring(spark, str(tmp_path), model_dir.root, output.root), expected
    )
    assert collect_sorted_rows(output.read("quarantine/births")) == [
        ("new", "unreadable_birth_id", records[-1])
    ]


def test_deployed_models_match_coefficient_and_node_tables(spark, larger_dir, tmp_path):
    estimates = dict(
        studies.home_birth_logistic_coefficients(spark, larger_dir)
        .select("term", "estimate")
        .collect()
    )
    nodes = {
        node.node_id: node
        for node in studies.home_birth_tree_rules(spark, larger_dir).collect()
    }
    training_rows = (
        studies.births_recoded(spark, larger_dir).filter("complete").collect()
    )
    seen_levels = {
        (name, birth[name]) for birth in training_rows for name in births.PREDICTORS
    }

    def score_birth(birth):
        if not birth.complete:
            return birth.birth_id, None, None, None, None
        log_odds = estimates["intercept"] + sum(
            estimates.get(f"{name}={birth[name]}", 0) for name in births.PREDICTORS
        )
        node = nodes[1]
        while node.split_column:
            node = nodes[
                2 * node.node_id
                + (birth[node.split_column] not in node.left_values.split("|"))
            ]
        unseen = any(
            (name, birth[name]) not in seen_levels for name in births.PREDICTORS
        )
        return (
            birth.birth_id,
            unseen,
            1 / (1 + math.exp(log_odds)),
            "not_" * (log_odds >= 0) + "home",
            node.predicted,
        )

    csv_tables_import(spark, larger_dir, str(tmp_path))
    expected = list(
        map(score_birth, studies.births_recoded(spark, str(tmp_path)).collect())
    )
    assert {"home", "not_home", None} == {row[-1] for row in expected}
    assert_same_rows(home_birth_model_deployment(spark, larger_dir), expected)
