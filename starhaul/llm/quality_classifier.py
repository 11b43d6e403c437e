"""Score document quality with a sparse ensemble of interpretable rules (RuleFit).

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the root of a shallow
tree is a rule over text statistics. A lasso logistic regression selects a few of them, and those are compiled into
one column expression, so scoring is a projection that computes only the statistics the rules reference.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    log,
    size,
)

from starhaul.functions.columns import make_struct
from starhaul.llm.frames import let, materialize, text_or_empty, with_struct_fields
from starhaul.llm.labels import labelled_sample
from starhaul.llm.statistics import (
    SYMBOL_PATTERN,
    non_blank_lines,
    count_matching_chars,
    count_duplicates,
    count_word_chars,
    extract_words,
)


def _safe_ratio(count: Column, total: Column) -> Column:
    return count / greatest(total, lit(1))


def _char_ratio_feature(character_class: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: _safe_ratio(
        count_matching_chars(text, character_class), length(text)
    )


# Feature functions, each taking a text column and its array of words.
STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "words": lambda _, words: size(words).cast("double"),
    "word_length": lambda _, words: _safe_ratio(count_word_chars(words), size(words)),
    "words_per_line": lambda text, words: _safe_ratio(
        size(words), size(non_blank_lines(text))
    ),
    # The Heaps' law exponent, which unlike the type-token ratio barely decreases with text length.
    "word_variety": lambda _, words: log(size(array_distinct(words)) + 2)
    / log(size(words) + 2),
    "repeated_line_share": lambda text, _: let(
        non_blank_lines(text),
        lambda lines: _safe_ratio(count_duplicates(lines), size(lines)),
    ),
    "symbol_share": _char_ratio_feature(SYMBOL_PATTERN),
    "capital_share": _char_ratio_feature(r"\p{Lu}"),
    "digit_share": _char_ratio_feature("[0-9]"),
    "exclamation_share": _char_ratio_feature("[!?]"),
    "punctuation_share": _char_ratio_feature("[.,;:]"),
}


class Condition(NamedTuple):
    """A predicate that compares a statistic with a threshold."""

    statistic: str
    is_above: bool
    threshold: float

    def sql(self) -> str:
        """Return the SQL predicate on the ``statistics`` struct, with the threshold at full precision."""
        return f"statistics.{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}D"

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, text: Column) -> Column:
        """Compile the model into a column expression for the probability of good quality."""
        terms = "".join(
            f", if({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        )
        log_odds = f"aggregate(array({self.intercept!r}D{terms}), 0D, (total, vote) -> total + vote)"
        required_statistics = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        logistic = expr(f"statistics -> 1 / (1 + exp(-{log_odds}))")
        return call_function(
            "transform", array(_compute_statistics(text, required_statistics)), logistic
        )[0]

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 20_000,
    trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` of the ``documents`` (doc_id, text) labelled 0 or 1 in ``labels``.

    A larger ``l1_penalty`` selects fewer rules. If either class is missing, the model has no rules and every text
    gets the smoothed prior of label 1, which is 0.5 if nothing is labelled.
    """
    sample_df = labelled_sample(documents, labels, label_column, max_rows)
    statistics_df = sample_df.select(
        "label", _compute_statistics(col("text"), STATISTICS).alias("statistics")
    )
    # Sort the bounded sample in a single partition so the model does not depend on input partitioning.
    train_df = materialize(
        statistics_df.repartition(1).sortWithinPartitions("statistics", "label")
    )
    num_positive, num_negative = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    rules = (
        _fit_tree_rules(train_df, trees, max_depth)
        if num_positive and num_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    indicators = [f"double({_rule_to_sql(rule)})" for rule in rules]
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=l1_penalty,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = lasso.fit(_assemble_features(train_df, indicators))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1. Scoring is deterministic and treats null text as empty."""
    return with_struct_fields(
        documents, make_struct(score=model.probability(text_or_empty(text_column)))
    )


def _compute_statistics(text: Column, names: Iterable[str]) -> Column:
    return let(
        extract_words(text),
        lambda words: make_struct(
            **{name: STATISTICS[name](text, words) for name in names}
        ),
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule)


def _assemble_features(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    return df.select(
        "label",
        array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features"),
    )


def _fit_tree_rules(train_df: DataFrame, trees: int, max_depth: int) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    model = forest.fit(
        _assemble_features(train_df, [f"statistics.{name}" for name in STATISTICS])
    )
    return sorted(
        {
            rule
            for tree in model.trees
            for rule in _extract_path_rules(tree._call_java("rootNode"), ())
        }
    )


def _extract_path_rules(node, path: Rule) -> Iterator[Rule]:
    """Yield the decision path to each descendant of a fitted tree node. A new bound replaces a looser one."""
    if not node.numDescendants():
        return
    split = node.split()
    statistic = list(STATISTICS)[split.featureIndex()]
    threshold = split.threshold()
    for is_above, child in ((False, node.leftChild()), (True, node.rightChild())):
        other_conditions = [
            cond
            for cond in path
            if (cond.statistic, cond.is_above) != (statistic, is_above)
        ]
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, is_above, threshold)])
        )
        yield rule
        yield from _extract_path_rules(child, rule)
