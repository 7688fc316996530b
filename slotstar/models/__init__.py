"""Linear regression, logistic regression and a classification tree, with significance tests and metrics.

Predictors are categorical or linear numeric terms. Counts and moments per combination of categories
are sufficient statistics for these models, so Spark aggregates them in a single scan and fitting
iterations never reread the input. Scoring uses column expressions.
"""
