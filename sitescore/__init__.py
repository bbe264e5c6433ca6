"""sitescore: scoring candidate RNA-modification sites from nanopore read signals on Spark.

Reads become sites, sites get labels and derived features, genes are split without
leakage, rare classes are rebalanced, logistic and kernel classifiers are fitted and
evaluated, and every site of every sequencing sample gets a modification probability.
Every step is a DataFrame-to-DataFrame function, so the whole workflow runs as Spark jobs.
"""

__version__ = "0.1.0"
