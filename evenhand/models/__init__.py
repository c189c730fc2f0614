"""Preprocessing recipes, learners and fitted models, including models from earlier releases."""
