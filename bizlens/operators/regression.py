"""Regression models on grouped rows: logistic fits, cross-validation, saved models, least squares.

Rows with the same model columns weigh in as one pattern with its counts, so a fit passes over
the patterns and not over all rows. A pattern touches one term per categorical column, and only
sums of terms that occur together are formed, so a column may have any number of levels. All
cross-validation folds are fitted in the same passes as the model of all rows. The driver holds
the terms and their matrix of sums, never rows or patterns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import cut_lineage
from bizlens.sources.tables import SchemaError

Z_95 = 1.959964
NULL_LEVEL = "null"
#: A term whose spread beside earlier terms is below this share of its own adds nothing.
ALIAS_SHARE = 1e-9
#: A term that keeps less than this share of its rows' information has no finite estimate.
LEAST_INFORMATION = 1e-8
MAX_PASSES = 60


@dataclass(frozen=True)
class Specification:
    """Columns of a model; an interaction is a categorical column times a number."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    interactions: tuple[tuple[str, str], ...] = ()

    @property
    def numbers(self) -> list[str]:
        return list(dict.fromkeys([*self.numeric, *(n for _, n in self.interactions)]))

    @property
    def levels(self) -> list[str]:
        return list(dict.fromkeys([*self.categorical, *(c for c, _ in self.interactions)]))


@dataclass(frozen=True)
class Term:
    """One column of the design: a number, a level, or a level times a number."""

    column: str | None = None
    level: str | None = None
    number: str | None = None

    @property
    def name(self) -> str:
        level = f"={NULL_LEVEL}" if self.level == NULL_LEVEL else self.level
        parts = ([f"{self.column}{level}"] if self.column else []) + ([self.number] if self.number else [])
        return ":".join(parts) or "intercept"


def level_key(column: str) -> Column:
    """A level as text, told apart from null: ``=value`` or ``null``."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(NULL_LEVEL))


@dataclass
class Design:
    """Terms in order, the reference level of each categorical column, and means for null numbers."""

    spec: Specification
    terms: list[Term]
    references: dict[str, str]
    means: dict[str, float]
    index: dict[tuple, int] = field(init=False)

    def __post_init__(self) -> None:
        self.index = {(t.column, t.level, t.number): i for i, t in enumerate(self.terms)}

    def is_reference(self, term: Term) -> bool:
        return term.column is not None and self.references[term.column] == term.level

    def encode(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and values of each row; an unknown level counts as the reference."""
        codes, values = [np.zeros(len(rows), np.int64)], [np.ones(len(rows))]
        numbers = {n: rows[f"x_{n}"].astype(float).fillna(self.means[n]).to_numpy() for n in self.spec.numbers}
        for n in self.spec.numeric:
            codes.append(np.full(len(rows), self.index[None, None, n]))
            values.append(numbers[n])
        for column, number in [(c, None) for c in self.spec.categorical] + list(self.spec.interactions):
            known = {level: i for (c, level, n), i in self.index.items() if (c, n) == (column, number)}
            codes.append(rows[f"l_{column}"].map(known).fillna(known[self.references[column]]).to_numpy(np.int64))
            values.append(numbers[number] if number else np.ones(len(rows)))
        return np.stack(codes, axis=1), np.stack(values, axis=1)


@dataclass
class State:
    """One model on its way: which terms are fitted, what they weigh, and rows set aside."""

    fitted: np.ndarray
    beta: np.ndarray
    #: (term, present, outcome): rows with (or without) the term all have this outcome.
    limits: list[tuple[int, bool, int]] = field(default_factory=list)

    def outcomes(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The outcome of rows set aside, NaN for the others."""
        found = np.full(len(codes), np.nan)
        for term, present, outcome in self.limits:
            has = ((codes == term) & (values != 0)).any(axis=1)
            found[np.isnan(found) & (has == present)] = outcome
        return found

    def probabilities(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.beta[codes] * values).sum(axis=1)))

    def scores(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        limit = self.outcomes(codes, values)
        return np.where(np.isnan(limit), self.probabilities(codes, values), limit)


# --- patterns --------------------------------------------------------------------------

def _model_columns(spec: Specification) -> list[Column]:
    return ([level_key(c).alias(f"l_{c}") for c in spec.levels]
            + [F.col(n).cast("double").alias(f"x_{n}") for n in spec.numbers])


def patterns_of(df: DataFrame, label: Column, spec: Specification, fold: Column | None = None) -> DataFrame:
    """Rows with equal model columns (and fold) counted together: ``n`` and the label's sum ``y``."""
    rows = df.select(*_model_columns(spec), (fold if fold is not None else F.lit(0)).alias("fold"), label.alias("y"))
    keys = [c for c in rows.columns if c != "y"]
    return cut_lineage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("double").alias("y")))


def design_of(patterns: DataFrame, spec: Specification) -> Design:
    """Terms of a specification; the reference is the most frequent level, ties by smaller value."""
    means = patterns.agg(F.lit(0), *[(F.sum(F.col(f"x_{n}") * F.col("n")) / F.sum(F.when(
        F.col(f"x_{n}").isNotNull(), F.col("n")))).alias(n) for n in spec.numbers]).first()
    levels: dict[str, list[str]] = {c: [] for c in spec.levels}
    references = {}
    if spec.levels:
        cells = patterns.select("n", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"l_{c}").alias("level"))
                                                         for c in spec.levels])).alias("cell"))
        counts = cells.groupBy("cell.column", "cell.level").agg(F.sum("n").alias("n")).collect()
        for r in sorted(counts, key=lambda r: (-r["n"], r["level"] != NULL_LEVEL, r["level"])):
            references.setdefault(r["column"], r["level"])
            levels[r["column"]].append(r["level"])
    for c in levels:
        references.setdefault(c, NULL_LEVEL)
        levels[c] = sorted({*levels[c], references[c]}, key=lambda v: (v == NULL_LEVEL, v))
    terms = [Term(), *(Term(c, v) for c in spec.categorical for v in levels[c]), *(Term(number=n) for n in spec.numeric),
             *(Term(c, v, n) for c, n in spec.interactions for v in levels[c])]
    return Design(spec, terms, references, {n: means[n] or 0.0 for n in spec.numbers})


def _sums(patterns: DataFrame, design: Design, states: list[State], weigh: bool) -> list[np.ndarray]:
    """Per model, the sums of products of all terms that occur together, in one pass.

    The last row and column hold the sums against the label, or against its residual when
    ``weigh`` asks for the weights of a logistic fit; the corner holds the log likelihood.
    Model 0 takes all rows, model i those outside fold i.
    """
    width = len(design.terms) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            codes, values = design.encode(rows)
            fold, n, y = rows["fold"].to_numpy(), rows["n"].to_numpy(float), rows["y"].to_numpy(float)
            for model, state in enumerate(states):
                use = np.isnan(state.outcomes(codes, values)) & ((fold != model) | (model == 0))
                c, v, k, t = codes[use], values[use], n[use], y[use]
                weight, target, corner = k, t, np.zeros(len(k))
                if weigh:
                    p = np.clip(state.probabilities(c, v), 1e-300, 1 - 1e-16)
                    weight, target, corner = k * p * (1 - p), t - k * p, t * np.log(p) + (k - t) * np.log1p(-p)
                pairs = [(i, j) for i in range(c.shape[1]) for j in range(i, c.shape[1])]
                keys = [np.minimum(c[:, i], c[:, j]) * width + np.maximum(c[:, i], c[:, j]) for i, j in pairs]
                sums = [v[:, i] * v[:, j] * weight for i, j in pairs]
                keys += [c[:, i] * width + width - 1 for i in range(c.shape[1])] + [np.full(len(k), width * width - 1)]
                sums += [v[:, i] * target for i in range(c.shape[1])] + [corner]
                found, place = np.unique(np.concatenate(keys), return_inverse=True)
                yield pd.DataFrame({"model": model, "key": found, "value": np.bincount(
                    place, np.concatenate(sums), minlength=len(found))})

    rows = (patterns.mapInPandas(partial, "model int, key long, value double")
                    .groupBy("model", "key").agg(F.sum("value").alias("value")).toPandas())
    out = []
    for model in range(len(states)):
        mine, total = rows[rows["model"] == model], np.zeros((width, width))
        total[mine["key"] // width, mine["key"] % width] = mine["value"]
        out.append(np.triu(total) + np.triu(total, 1).T)
    return out


def _independent(sums: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Which of the candidate terms are no linear combination of the intercept and earlier ones."""
    n = sums[0, 0]
    if n == 0:
        return np.zeros(len(candidates), bool)
    centred = sums - np.outer(sums[0], sums[0]) / n
    keep, factor = np.zeros(len(candidates), bool), np.zeros((0, len(sums)))
    keep[0] = True
    for j in np.flatnonzero(candidates[1:]) + 1:
        spread, own = centred[j, j], sums[j, j]
        if spread <= ALIAS_SHARE * own:
            continue
        row = centred[j] - factor[:, j] @ factor
        if row[j] > ALIAS_SHARE * spread:
            factor = np.vstack([factor, row / math.sqrt(row[j])])
            keep[j] = True
    return keep


def _new_limits(sums: np.ndarray, state: State) -> list[tuple[int, bool, int]]:
    """0/1 terms whose rows, or all other rows, have one outcome and so no finite estimate."""
    n, positives = sums[0, 0], sums[0, -1]
    found = []
    if positives in (0, n):
        return found
    seen = {term for term, _, _ in state.limits}
    for j in range(1, len(sums) - 1):
        with_term, hits = sums[0, j], sums[j, -1]
        if j in seen or sums[j, j] != with_term or not 0 < with_term < n:
            continue
        for present, rows, y in ((True, with_term, hits), (False, n - with_term, positives - hits)):
            if y in (0, rows):
                found.append((j, present, int(y > 0)))
                break
    return found


def _solve(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    scaled = matrix / np.outer(scale, scale)
    try:
        return np.linalg.solve(scaled, target / scale) / scale
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(scaled, target / scale, rcond=1e-12)[0] / scale


# --- logistic models -------------------------------------------------------------------

@dataclass
class LogisticModel:
    """A fitted model that scores rows, describes its terms, and can be saved and loaded."""

    design: Design
    state: State
    std_errors: np.ndarray
    #: Linearly independent terms over all training rows, intercept included.
    n_parameters: int

    def coefficients(self) -> dict[str, float]:
        return {t.name: float(b) for t, b, fitted in zip(self.design.terms, self.state.beta, self.state.fitted) if fitted}

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability of each row; rows with equal model columns get the same one."""
        missing = sorted({*self.design.spec.levels, *self.design.spec.numbers} - set(df.columns))
        if missing:
            raise SchemaError(f"the model needs {', '.join(missing)}")
        design, state = self.design, self.state

        @F.pandas_udf("double")
        def probability(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(state.scores(*design.encode(rows)))

        columns = _model_columns(design.spec) or [F.lit(0).alias("none")]
        return df.withColumn(name, probability(F.struct(*columns)))

    def terms(self, spark: SparkSession) -> DataFrame:
        """One row per term: coefficient, standard error, z, p-value, odds ratio and 95% interval.

        Terms left out of the fit, as combinations of earlier ones or for want of a finite
        estimate, have null figures. Reference levels have no row.
        """
        rows = []
        for t, b, se, fitted in zip(self.design.terms, self.state.beta, self.std_errors, self.state.fitted):
            if self.design.is_reference(t):
                continue
            b, se = (float(b) if fitted else None), (float(se) if fitted and np.isfinite(se) else None)
            z = b / se if se else None
            rows.append((t.name, b, se, z, None if z is None else math.erfc(abs(z) / math.sqrt(2)), _exp(b),
                         *(_exp(b + side * Z_95 * se) if se else None for side in (-1, 1))))
        return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, p_value double, "
                                           "odds_ratio double, ci_low double, ci_high double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``: ``design`` to score with, ``terms`` to read."""
        limits = {(term, present): (order, outcome) for order, (term, present, outcome) in enumerate(self.state.limits)}
        spec, rows = self.design.spec, []
        for i, t in enumerate(self.design.terms):
            order, outcome = limits.get((i, True)) or limits.get((i, False)) or (None, None)
            rows.append((i, t.column, t.level, t.number, float(self.state.beta[i]), float(self.std_errors[i]),
                         bool(self.state.fitted[i]), self.design.is_reference(t), order, (i, True) in limits, outcome,
                         self.n_parameters))
        spark.createDataFrame(rows, _SAVED).write.mode("overwrite").parquet(f"{path.rstrip('/')}/design/terms")
        means = [(n, self.design.means[n], n in spec.numeric) for n in spec.numbers]
        spark.createDataFrame(means, "number string, mean double, alone boolean").write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/design/numbers")
        self.terms(spark).write.mode("overwrite").parquet(f"{path.rstrip('/')}/terms")


_SAVED = ("position int, column string, level string, number string, coefficient double, std_error double, fitted boolean, "
          "is_reference boolean, limit_order int, limit_present boolean, limit_outcome int, n_parameters int")


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    """A model written by `LogisticModel.save`; only its terms are read."""
    rows = spark.read.schema(_SAVED).parquet(f"{path.rstrip('/')}/design/terms").orderBy("position").collect()
    numbers = spark.read.parquet(f"{path.rstrip('/')}/design/numbers").collect()
    terms = [Term(r["column"], r["level"], r["number"]) for r in rows]

    def in_order(values) -> tuple:
        return tuple(dict.fromkeys(values))

    spec = Specification(in_order(t.column for t in terms if t.column and not t.number),
                         in_order(t.number for t in terms if t.number and not t.column),
                         in_order((t.column, t.number) for t in terms if t.column and t.number))
    references = {r["column"]: r["level"] for r in rows if r["is_reference"]}
    limits = sorted((r["limit_order"], r["position"], r["limit_present"], r["limit_outcome"])
                    for r in rows if r["limit_order"] is not None)
    state = State(np.array([r["fitted"] for r in rows]), np.array([r["coefficient"] for r in rows]),
                  [limit[1:] for limit in limits])
    return LogisticModel(Design(spec, terms, references, {r["number"]: r["mean"] for r in numbers}), state,
                         np.array([r["std_error"] for r in rows]), rows[0]["n_parameters"])


def _exp(x: float | None) -> float | None:
    return None if x is None else math.exp(min(x, 700.0))


@dataclass
class LogisticFit:
    """The model of all rows, those that each left out one fold, and the patterns they were fitted to."""

    model: LogisticModel
    folds: list[State]
    patterns: DataFrame

    def scored_counts(self) -> DataFrame:
        """Rows and positives per score: fold 0 is the model on its own rows, others what each left out."""
        design, states = self.model.design, [self.model.state, *self.folds]

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                codes, values = design.encode(rows)
                for fold, state in enumerate(states):
                    mine = (rows["fold"].to_numpy() == fold) | (fold == 0)
                    part = rows[mine]
                    yield pd.DataFrame({"fold": fold, "score": state.scores(codes[mine], values[mine]),
                                        "positives": part["y"].astype("int64"), "n": part["n"].astype("int64")})

        return self.patterns.mapInPandas(scored, "fold int, score double, positives long, n long")


def fit_logistic(df: DataFrame, label: str, spec: Specification, fold: Column | None = None, folds: int = 0) -> LogisticFit:
    """Unpenalized logistic regression with intercept, by maximum likelihood.

    Terms that are combinations of earlier ones stay out of the fit. So do terms without a
    finite estimate, because their rows (or all others) have one outcome; these rows are set
    aside and scored with that outcome. With ``folds``, a model without each fold (numbered
    from 1 by ``fold``) is fitted in the same passes. A null number takes the mean, and null
    is a level like any other.
    """
    patterns = patterns_of(df, F.col(label).cast("int"), spec, fold)
    design = design_of(patterns, spec)
    active = np.array([not design.is_reference(t) for t in design.terms])
    states = [State(active, np.zeros(len(active))) for _ in range(folds + 1)]
    sums = _sums(patterns, design, states, weigh=False)
    n_parameters = int(_independent(sums[0], active).sum())
    while any(found := [_new_limits(s, state) for s, state in zip(sums, states)]):
        states = [replace(state, limits=state.limits + new) for state, new in zip(states, found)]
        sums = _sums(patterns, design, states, weigh=False)
    for s, state in zip(sums, states):
        limited = np.isin(np.arange(len(active)), [term for term, _, _ in state.limits])
        state.fitted = _independent(s, active & ~limited)
        n, positives = s[0, 0], s[0, -1]
        state.beta[0] = math.log((positives + 0.5) / (n - positives + 0.5))
    return LogisticFit(_converged(patterns, design, states, n_parameters), states[1:], patterns)


def _converged(patterns: DataFrame, design: Design, states: list[State], n_parameters: int) -> LogisticModel:
    """Newton steps for all models at once, halved where the likelihood would fall."""
    steps, likelihoods = [np.zeros_like(s.beta) for s in states], [-np.inf] * len(states)
    for _ in range(MAX_PASSES):
        sums, open_ = _sums(patterns, design, states, weigh=True), False
        for i, (s, state) in enumerate(zip(sums, states)):
            if s[-1, -1] < likelihoods[i] - 1e-9 * abs(likelihoods[i]):
                steps[i] = steps[i] / 2
                state.beta, open_ = state.beta - steps[i], True
                continue
            use = np.flatnonzero(state.fitted)
            step, likelihoods[i] = np.zeros_like(state.beta), s[-1, -1]
            if len(use) and s[0, 0]:
                step[use] = _solve(s[np.ix_(use, use)], s[use, -1])
            gain = float(step @ s[:-1, -1])
            state.beta, steps[i] = state.beta + step, step
            open_ |= gain > 1e-10
        if not open_:
            break
    use, errors = np.flatnonzero(states[0].fitted), np.full(len(states[0].beta), np.nan)
    information = sums[0][np.ix_(use, use)]
    variances = np.diag(np.linalg.pinv(information, hermitian=True)) if len(use) else np.empty(0)
    rows = np.diag(_sums(patterns, design, states[:1], weigh=False)[0])[use]
    with np.errstate(divide="ignore", invalid="ignore"):
        known = (variances > 0) & (1 / (variances * rows) > LEAST_INFORMATION)
        errors[use] = np.where(known, np.sqrt(variances), np.nan)
    return LogisticModel(design, states[0], errors, n_parameters)


def fit_linear(df: DataFrame, label: str, categorical: Sequence[str]) -> tuple[int, int, float]:
    """Least squares with intercept on categorical columns: rows used, parameters and R squared."""
    spec = Specification(tuple(categorical))
    # Centred first, so that the sums of squares keep their digits.
    centre = df.agg(F.avg(label)).first()[0] or 0.0
    value = F.col(label).cast("double") - F.lit(float(centre))
    patterns = patterns_of(df, value, spec)
    design = design_of(patterns, spec)
    active = np.array([not design.is_reference(t) for t in design.terms])
    sums = _sums(patterns, design, [State(active, np.zeros(len(active)))], weigh=False)[0]
    total = df.agg(F.sum(value * value)).first()[0]
    use = np.flatnonzero(_independent(sums, active))
    explained = float(_solve(sums[np.ix_(use, use)], sums[use, -1]) @ sums[use, -1]) if len(use) else 0.0
    return int(sums[0, 0]), int(active.sum()), explained / total if total else 0.0
