"""Save and load fitted classifiers so that training and scoring can run as separate jobs.

Both models and their categories are stored in a single row of one table. An interrupted write therefore
leaves no models at all, never a mix of old and new versions.
"""

from dataclasses import asdict
from typing import NamedTuple

from slotstar.models.logistic import LogisticModel
from slotstar.models.terms import DummyEncoding
from slotstar.models.tree import Node, Tree
from slotstar.sources import filesystem
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import OutputFolder

_TABLE = "models"
_SCHEMA = """
    categories map<string, array<string>>,
    logistic struct<
        estimates: map<string, double>, std_errors: map<string, double>, deviance: double, null_deviance: double>,
    tree map<bigint, struct<events: bigint, others: bigint, factor: string, left_levels: array<string>>>"""


class Classifiers(NamedTuple):
    """A logistic model and a decision tree fitted on the same factors."""

    logistic: LogisticModel
    tree: Tree

    def save(self, folder: OutputFolder) -> None:
        """Save both models to `folder`, overwriting any existing ones."""
        nodes = {node_id: asdict(node) for node_id, node in self.tree.items()}
        row = (self.logistic.indicators.levels, asdict(self.logistic), nodes)
        folder.save(_TABLE, inline_table(folder.spark, [row], _SCHEMA))

    @classmethod
    def load(cls, folder: OutputFolder) -> "Classifiers":
        """Load both models from `folder` exactly as they were saved."""
        row = (
            filesystem.exists(folder.spark, folder.path(_TABLE))
            and folder.read(_TABLE, _SCHEMA).first()
        )
        if not row:
            raise ValueError(f"No trained models are stored in {folder.root}.")
        tree = {
            node_id: Node(*node[:3], tuple(node.left_levels))
            for node_id, node in row.tree.items()
        }
        return cls(LogisticModel(DummyEncoding(row.categories), *row.logistic), tree)
