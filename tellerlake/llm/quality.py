"""A quality classifier based on a small, interpretable rule ensemble (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on statistics of labelled texts. The path to each node
is a conjunction of threshold conditions, and lasso logistic regression selects a sparse subset of
these rules. The result compiles to a single column expression, so scoring needs no model on the
executors and no shuffle.

Scores depend only on the text. Null, empty and blank texts are scored normally, with all statistics
equal to 0. Every row is scored, including duplicates and rows without an id, and empty input
returns no rows.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.tasks import select_id_and_text, unused_name
from tellerlake.llm.text_statistics import STATISTICS, with_statistics
from tellerlake.operators.frames import alias_columns
from tellerlake.operators.latest import earliest_by_key
from tellerlake.session import checkpointed

# Matches a tree branch in Spark's toDebugString output. Indentation indicates depth.
BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)

THRESHOLDS_PER_STATISTIC = 512


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds of high quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the score as a column expression over a struct of statistics."""
        terms = (
            F.when(_rule_predicate(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(
        self, docs: DataFrame, text_column: str = "text", output_column: str = "score"
    ) -> DataFrame:
        """Add or replace ``output_column`` with a quality score from 0 to 1 (higher is better)."""
        stats_column = unused_name("statistics")
        docs_with_stats = with_statistics(docs, stats_column, text_column)
        return docs_with_stats.withColumn(
            output_column, self.probability(F.col(stats_column))
        ).drop(stats_column)

    def keep(
        self, docs: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with all columns unchanged."""
        score_column = unused_name("score")
        return (
            self.score(docs, text_column, score_column)
            .filter(F.col(score_column) >= min_score)
            .drop(score_column)
        )

    def to_json(self) -> str:
        """Serialize the model to JSON for later scoring."""
        rules = [
            [[*map(astuple, rule)], weight] for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        weights = {
            tuple(Condition(*fields) for fields in rule): w
            for rule, w in payload["rules"]
        }
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        rules = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 30_000,
    num_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.0005,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` labelled documents, sampled by id hash.

    ``l1_penalty`` is the lasso regularization strength. Only labels 0 and 1 are used. Ids that are
    null, have no document or have conflicting labels are excluded, and an id with several texts
    counts once. With no negative examples, every text scores 1, so nothing is rejected without
    evidence. With only negative examples, every text scores 0.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    examples = _sample_training_examples(
        texts, labels, id_column, label_column, max_examples
    )
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_positive or not num_negative:
        return RuleEnsemble(-math.inf if num_negative else math.inf, {})

    def assemble_features(columns: Iterator[Column]) -> DataFrame:
        return examples.select(
            "label", array_to_vector(F.array(*columns)).alias("features")
        )

    statistics = F.col("statistics")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=THRESHOLDS_PER_STATISTIC, seed=0
    ).fit(assemble_features(statistics[name] for name in STATISTICS))
    if not (rules := sorted(set(parse_tree_paths(forest.toDebugString)))):
        return RuleEnsemble(math.log(num_positive / num_negative), {})
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=l1_penalty,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(
        checkpointed(
            assemble_features(
                _rule_predicate(rule, statistics).cast("double") for rule in rules
            )
        )
    )
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the rule leading to each non-root node, omitting conditions implied by later ones."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTICS[int(feature)], comparison == ">", float(threshold)
        )
        tightest_bounds = {
            (condition.statistic, condition.above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _rule_predicate(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, id_column: str, label_column: str, limit: int
) -> DataFrame:
    """Sample examples with ``label`` and ``statistics``, ordered independently of partitioning."""
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select(F.col(id_column).cast("long"), F.col(label_column).cast("double"))
        .toDF("doc_id", "label")
        .filter("label IN (0, 1)")
        .join(texts, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(*alias_columns(label="avg(label)"))
        .filter("label IN (0, 1)")
        .orderBy(*sample_order)
        .limit(limit)
    )
    examples = with_statistics(
        texts.join(F.broadcast(sampled_labels), "doc_id"), "statistics"
    ).drop("text")
    deduplicated = earliest_by_key(examples, ["doc_id"], ["statistics"])
    return checkpointed(deduplicated.orderBy(*sample_order).limit(limit))
