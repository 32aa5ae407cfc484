"""Default hyperparameters and search spaces for the founder jobs. Each job also accepts overrides.

Only hyperparameters that take effect are listed. Spark ML's MLPs offer no choice of activation, learning rate or
regularisation, so only their layer sizes and maximum iterations are tuned.
"""

from __future__ import annotations

from dataclasses import replace

from tabwright.learning.bayes import GaussianBayes
from tabwright.learning.boosting import BoostedTrees
from tabwright.learning.forest import RandomForest
from tabwright.learning.logistic import Logistic
from tabwright.learning.network import Network
from tabwright.learning.newton_boosting import NewtonBoosting
from tabwright.learning.search import SearchSpace
from tabwright.learning.svm import RadialSvm

SEARCH_CV_FOLDS = 3
THRESHOLD_CV_FOLDS = 5

FULL_DEPTH_FOREST = RandomForest(n_trees=100)
TUNED_FOREST = RandomForest(n_trees=200, max_depth=10)
SHALLOW_BOOSTING = BoostedTrees(n_trees=200, rate=0.1, max_depth=3)
SVM = RadialSvm(c=1.0, gamma="scale")
TWO_LAYER_MLP = Network(layers=(64, 32))

# Three boosting variants: leaf-wise with few large leaves, deep trees with subsampling, and depth-wise at fixed depth.
_LEAFWISE_BASE = NewtonBoosting(max_depth=None, max_leaves=31, min_leaf_rows=20, l2=0)
LEAFWISE_BOOSTING = replace(_LEAFWISE_BASE, n_trees=1000, rate=0.05, feature_share=0.8)
SUBSAMPLED_BOOSTING = NewtonBoosting(
    n_trees=1000, rate=0.05, max_depth=7, row_share=0.8, feature_share=0.8
)
DEPTHWISE_BOOSTING = NewtonBoosting(n_trees=1000, rate=0.05, max_depth=6, l2=3)
BOOSTING_MODELS = {
    "boost_leaf": LEAFWISE_BOOSTING,
    "boost_sampled": SUBSAMPLED_BOOSTING,
    "boost_depth": DEPTHWISE_BOOSTING,
}

FIVE_MODEL_ESTIMATORS = {
    "logistic": Logistic(),
    "forest": FULL_DEPTH_FOREST,
    "boosting": SHALLOW_BOOSTING,
    "svm": SVM,
    "mlp": TWO_LAYER_MLP,
}

PERSISTED_ESTIMATORS = {
    "forest": TUNED_FOREST,
    "boosting": SHALLOW_BOOSTING,
    "mlp": TWO_LAYER_MLP,
}
REFIT_ESTIMATORS = {"logistic": Logistic(), "forest": TUNED_FOREST}

STACKING_BASE_MODELS = {
    "boosting": BoostedTrees(n_trees=300, rate=0.05, max_depth=4),
    "forest": RandomForest(n_trees=300, max_depth=10),
    "mlp": Network(layers=(100, 50)),
}

_FOREST_DEPTHS = (10, 20, None)
_ITERATIONS = (10, 20, 30, 50, 100, 400)

FOREST_GRID = SearchSpace(
    FULL_DEPTH_FOREST,
    {
        "n_trees": (100, 200),
        "max_depth": _FOREST_DEPTHS,
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 4),
    },
)

ROUNDS_SEARCH = SearchSpace(SHALLOW_BOOSTING, {"n_trees": tuple(range(25, 301, 25))})

LOGISTIC_SEARCH = SearchSpace(
    Logistic(), {"c": [10 ** (-3 + 6 * step / 19) for step in range(20)]}, n_draws=15
)

BOOSTING_SEARCH = SearchSpace(
    replace(_LEAFWISE_BASE, n_trees=2000),
    {
        "rate": (0.01, 0.03, 0.05, 0.1),
        "max_leaves": (20, 31, 50, 70),
        "max_depth": (None, 6, 8, 10),
        "min_leaf_rows": (10, 20, 50, 100),
        "row_share": (0.6, 0.8, 1.0),
        "feature_share": (0.6, 0.8, 1.0),
        "l1": (0, 0.1, 0.5, 1),
        "l2": (0, 0.1, 0.5, 1),
    },
    n_draws=50,
)

MLP_SEARCH = SearchSpace(
    Network(standardize=True),
    {
        "layers": ((64,), (128,), (64, 32), (128, 64), (128, 128)),
        "max_iterations": _ITERATIONS,
    },
    n_draws=30,
)

TWO_MODEL_SEARCH_SPACES = {
    "mlp": SearchSpace(
        Network(),
        {
            "layers": (
                (64,),
                (128,),
                (256,),
                (64, 32),
                (128, 64),
                (256, 128),
                (128, 128),
            ),
            "max_iterations": _ITERATIONS,
        },
        n_draws=40,
    ),
    "boost_leaf": SearchSpace(
        replace(_LEAFWISE_BASE, n_trees=1200),
        {
            "rate": (0.01, 0.03, 0.05),
            "max_leaves": (31, 50, 70, 100),
            "max_depth": (None, 6, 8, 10),
            "min_leaf_rows": (10, 20, 50, 100),
            "row_share": (0.7, 0.8, 1.0),
            "feature_share": (0.7, 0.8, 1.0),
            "l1": (0, 0.1, 0.5),
            "l2": (0, 0.1, 0.5),
        },
        n_draws=40,
    ),
}

FOUR_MODEL_SEARCH_SPACES = {
    "GradientBoosting": SearchSpace(
        BoostedTrees(),
        {
            "n_trees": (100, 200, 300),
            "rate": (0.01, 0.05, 0.1),
            "max_depth": (3, 4, 5),
            "row_share": (0.8, 0.9, 1.0),
        },
        n_draws=10,
    ),
    "RandomForest": SearchSpace(
        FULL_DEPTH_FOREST,
        {**FOREST_GRID.values, "n_trees": (100, 200, 300)},
        n_draws=10,
    ),
    "SVM": SearchSpace(
        RadialSvm(), {"c": (0.1, 1, 10), "gamma": ("scale", "auto")}, n_draws=10
    ),
    "NeuralNetwork": SearchSpace(
        Network(),
        {"layers": ((50,), (100,), (50, 50), (100, 50)), "max_iterations": _ITERATIONS},
        n_draws=10,
    ),
}

_BOOSTING_500 = NewtonBoosting(n_trees=500)
_DEPTH_RATE_GRID = {"max_depth": (4, 6, 8), "rate": (0.03, 0.05, 0.1)}
SIX_MODEL_SEARCH_SPACES = {
    "logistic": LOGISTIC_SEARCH,
    "mlp": SearchSpace(
        Network(),
        {"layers": ((64,), (128,), (64, 32), (128, 64)), "max_iterations": _ITERATIONS},
        n_draws=15,
    ),
    "nbayes": SearchSpace(
        GaussianBayes(),
        {"smoothing": [10 ** (-9 + 8 * step / 9) for step in range(10)]},
        15,
    ),
    "boost_leaf": SearchSpace(
        replace(_LEAFWISE_BASE, n_trees=500),
        {
            "rate": (0.01, 0.03, 0.05),
            "max_leaves": (31, 50, 70),
            "min_leaf_rows": (10, 20, 50),
        },
        n_draws=15,
    ),
    "boost_sampled": SearchSpace(
        _BOOSTING_500, {**_DEPTH_RATE_GRID, "row_share": (0.7, 0.9, 1.0)}, n_draws=15
    ),
    "boost_depth": SearchSpace(
        _BOOSTING_500, {**_DEPTH_RATE_GRID, "l2": (1, 3, 5)}, n_draws=15
    ),
}
