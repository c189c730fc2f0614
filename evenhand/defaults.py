"""Default settings for the hiring study. Operators accept arguments to override them."""

from fractions import Fraction

# Global random seed, training split fraction, and minimum probability for predicting class 1.
SEED = 1266
TRAIN_FRACTION = 0.7
THRESHOLD = 0.5

# Four-fifths rule threshold, the two groups compared in fairness gaps, and the privileged group.
FOUR_FIFTHS = Fraction(4, 5)
COMPARED_GROUPS = (0, 1)
PRIVILEGED_GROUP = 1

# Number of trees in a random forest or boosted model.
NUM_TREES = 300

# Model names. Ties between mitigated models go to the one listed first.
BASELINE_LOGIT = "baseline_logit"
MITIGATED_LOGIT = "mitigated_logit"
MITIGATED_FOREST = "mitigated_rf"
MITIGATED_BOOSTING = "mitigated_xgb"
LOGIT_MODELS = (BASELINE_LOGIT, MITIGATED_LOGIT)
MITIGATED_MODELS = (MITIGATED_LOGIT, MITIGATED_FOREST, MITIGATED_BOOSTING)
ALL_MODELS = (BASELINE_LOGIT, *MITIGATED_MODELS)
