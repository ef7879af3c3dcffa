"""The deployed logistic model, stored as a table with one row per input plus the intercept."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from returnrisk.functions.numbers import sql_double
from returnrisk.modeling.classifiers import PROBABILITY, logistic
from returnrisk.operators.ordering import rank_top
from returnrisk.schemas import CATEGORY_INPUTS, EARLY_INPUTS, LATE_INPUTS, MODEL_INPUTS

INTERCEPT = "intercept"
EARLY_MARGIN = "_early_margin"


@dataclass(frozen=True)
class DeployedModel:
    """A logistic model whose 28 terms are inlined as literals, so scoring needs no join."""

    terms: Mapping[str, Row]

    @classmethod
    def from_table(cls, table: DataFrame) -> DeployedModel:
        """Load the model, validating that the table has exactly the 27 inputs and the intercept."""
        expected = sorted([*MODEL_INPUTS, INTERCEPT])
        rows = table.limit(len(expected) + 1).collect()
        if sorted(row["feature"] for row in rows) != expected:
            raise ValueError(
                "the model needs one row for each input and one for the intercept"
            )
        return cls({row["feature"]: row for row in rows})

    def fold_early(self, features: DataFrame) -> DataFrame:
        """Replace the early inputs with a partial margin for :meth:`score_known` to complete.

        Terms are summed in the same order as in single-step scoring, so results are bit-identical.
        """
        return features.withColumn(EARLY_MARGIN, F.expr(self._early_margin())).drop(
            *EARLY_INPUTS
        )

    def score_known(self, features: DataFrame) -> DataFrame:
        """Replace the 27 inputs with ``rto_probability``, which is null for unknown categories."""
        encoded_cols = {}
        for name in CATEGORY_INPUTS:
            categories = F.lit(self.terms[name]["categories"]).cast("array<string>")
            encoded_cols[name] = (
                F.nullif(F.array_position(categories, F.col(name)), F.lit(0)) - 1
            )
        early_margin = (
            EARLY_MARGIN if EARLY_MARGIN in features.columns else self._early_margin()
        )
        margin = " + ".join([early_margin, *map(self._term, LATE_INPUTS)])
        scored = features.withColumns(encoded_cols).withColumn(
            PROBABILITY, logistic(F.expr(margin))
        )
        return scored.drop(*MODEL_INPUTS, EARLY_MARGIN)

    def _early_margin(self) -> str:
        intercept = sql_double(self.terms[INTERCEPT]["coefficient"])
        return " + ".join([intercept, *map(self._term, EARLY_INPUTS)])

    def _term(self, name: str) -> str:
        fields = ("coefficient", "mean_value", "scale_value")
        weight, mean, scale = (sql_double(self.terms[name][field]) for field in fields)
        return f"{weight} * (({name} - {mean}) / {scale})"


def get_top_features(table: DataFrame, count: int) -> DataFrame:
    """Return the top features by signed coefficient, so features that reduce risk rank last."""
    features = table.filter(F.col("feature") != INTERCEPT)
    importances = features.select("feature", F.col("coefficient").alias("importance"))
    return rank_top(importances, [F.desc("importance"), "feature"], count)
