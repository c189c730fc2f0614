"""Single-machine reference implementations that follow the mathematical definitions directly."""

import numpy as np
import pandas as pd

from evenhand.datasets import APPLICATIONS, Dataset


def load_prepared_records(data_dir: str, dataset: Dataset) -> pd.DataFrame:
    records = pd.read_parquet(f"{data_dir}/{dataset.table}.parquet").sort_values(
        "record_id"
    )
    if dataset is APPLICATIONS:
        for name, positive in (("gender", "Male"), ("final_decision", "Selected")):
            records[name] = (
                (records[name] == positive).astype(float).where(records[name].notna())
            )
        education = records.education_level
        records["education_level"] = education.where(
            education.isin(["Bachelors", "Masters"])
        )
    else:
        for name in dataset.categories:
            records[name] = records[name].map(
                lambda code: str(int(code)), na_action="ignore"
            )
    return records.rename(columns={dataset.decision: "outcome"})


def load_complete_records(data_dir: str, dataset: Dataset) -> pd.DataFrame:
    records = load_prepared_records(data_dir, dataset).dropna(subset=dataset.predictors)
    return records[records.outcome.isin([0, 1])]


def cell_weights(records: pd.DataFrame, group_col: str = "gender") -> np.ndarray:
    cells = records.groupby([group_col, "outcome"])
    return (len(records) / (cells.ngroups * cells.outcome.transform("size"))).to_numpy()


def build_design_matrix(records: pd.DataFrame, dataset: Dataset) -> pd.DataFrame:
    """Return the predictors as floats, one-hot encoding categories and dropping the first level."""
    categories = list(dataset.categories)
    features = pd.get_dummies(
        records[dataset.predictors], columns=categories, drop_first=True
    )
    return features.astype(float)


def logistic(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_logit(features: pd.DataFrame, outcome, weight=1.0) -> pd.Series:
    """Fit a logistic regression by maximum likelihood and return its coefficients by name."""
    features = features.assign(intercept=1.0)
    x = features.to_numpy()
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        p = logistic(x @ coefficients)
        hessian = (x.T * weight * p * (1 - p)) @ x
        coefficients += np.linalg.solve(
            hessian, x.T @ (weight * (np.asarray(outcome) - p))
        )
    return pd.Series(coefficients, features.columns)


def predict_logit(features: pd.DataFrame, coefficients: pd.Series) -> np.ndarray:
    return logistic(features.assign(intercept=1.0) @ coefficients).to_numpy()


def log_loss(outcome, probability, weight=None) -> float:
    likelihood = np.where(outcome == 1, probability, 1 - probability)
    return np.average(-np.log(likelihood), weights=weight)


def auc(outcome, probability) -> float:
    outcome, probability = np.asarray(outcome), np.asarray(probability)
    negatives = np.sort(probability[outcome == 0])
    ranks = [
        negatives.searchsorted(probability[outcome == 1], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negatives)


def bandwidth(values: np.ndarray) -> float:
    stddev = (values - values[0]).std(ddof=1)
    iqr = np.ptp(np.quantile(values, [0.25, 0.75]))
    scale = min(stddev, iqr / 1.34) or stddev or abs(values[0]) or 1
    return 0.9 * scale * len(values) ** -0.2


def density(values: np.ndarray, grid: np.ndarray, kernel_width: float) -> np.ndarray:
    distances = (grid[:, None] - values) / kernel_width
    return np.exp(-0.5 * distances**2).mean(axis=1) / (
        kernel_width * np.sqrt(2 * np.pi)
    )


def percentile_grid(values) -> dict[int, float]:
    """Return the distinct percentile values, each keyed by its lowest percentile rank."""
    quantiles = pd.Series(np.quantile(values, np.arange(101) / 100))
    return quantiles[~quantiles.round(9).duplicated()].to_dict()


class ReferenceScorer:
    """Evaluates a dataset's stored models by iterating over their term and leaf tables."""

    def __init__(self, data_dir: str, dataset: Dataset):
        def load_parameters(name):
            rows = pd.read_parquet(f"{data_dir}/{name}.parquet")
            return list(rows[rows.dataset == dataset.name].itertuples())

        self.predictors = dataset.predictors
        self._terms = load_parameters("model_terms")
        self._leaves = load_parameters("model_leaves")
        self.background = load_complete_records(data_dir, dataset)
        for name in dataset.categories:
            levels = [term.category for term in self._terms if term.feature == name]
            self.background = self.background[self.background[name].isin(levels)]

    def predict(self, model: str, records: pd.DataFrame) -> np.ndarray:
        feature_cache = {("intercept", ""): 1.0}

        def encode(feature, level):
            if (feature, level) not in feature_cache:
                column = records[feature] == level if level else records[feature]
                feature_cache[feature, level] = column.to_numpy(float)
            return feature_cache[feature, level]

        total = np.zeros(len(records))
        leaf_counts = np.zeros(len(records))
        for t in self._terms:
            if t.model == model:
                total += (
                    t.coefficient
                    * (encode(t.feature, t.category) - t.center)
                    / t.spread
                )
        for leaf in self._leaves:
            if leaf.model == model:
                in_leaf = np.ones(len(records), bool)
                for bound in leaf.bounds:
                    feature, level, low, high = bound.values()
                    if low is not None:
                        in_leaf &= encode(feature, level) >= low
                    if high is not None:
                        in_leaf &= encode(feature, level) < high
                total += in_leaf * leaf.leaf_value
                leaf_counts += in_leaf
        return total / leaf_counts if model == "mitigated_rf" else logistic(total)

    def break_down(
        self, model: str, background: pd.DataFrame, instance
    ) -> dict[str, float]:
        """Return the mean prediction as each feature in turn is fixed to the instance's value."""

        def predict_means(subsets):
            size, perturbed = len(background), {}
            for name in self.predictors:
                original, fixed = background[name].to_numpy(), np.full(
                    size, instance[name]
                )
                perturbed[name] = np.concatenate(
                    [fixed if name in s else original for s in subsets]
                )
            return (
                self.predict(model, pd.DataFrame(perturbed))
                .reshape(-1, size)
                .mean(axis=1)
            )

        baseline, *single_feature_means = predict_means([[], *zip(self.predictors)])
        effects = dict(
            zip(self.predictors, np.abs(single_feature_means - baseline).round(11))
        )
        order = sorted(effects, key=effects.get, reverse=True)
        cumulative_means = predict_means(
            [order[:count] for count in range(len(order) + 1)]
        )
        return dict(zip(["intercept", *order], cumulative_means))


def min_expected_auc(data_dir: str, dataset: Dataset, test_size: int) -> float:
    """Return the AUC of a logistic fit on all records, minus a margin and test sampling noise."""
    records = load_complete_records(data_dir, dataset)
    features = build_design_matrix(records, dataset)
    fitted = predict_logit(features, fit_logit(features, records.outcome))
    return auc(records.outcome, fitted) - 0.03 - 2.5 / np.sqrt(test_size)
