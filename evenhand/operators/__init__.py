"""DataFrame transformations.

Column names are passed as arguments. ``by`` lists the grouping columns. Each group is processed
independently, so one job covers every dataset, model or employer.
"""
