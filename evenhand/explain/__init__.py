"""Model explainability.

Explanations perturb a background dataset and rescore it. The background must contain only valid
model inputs, as returned by ``Recipe.conform``. Perturbed rows are generated, scored and
aggregated within one stage, so they are never shuffled or persisted.
"""
