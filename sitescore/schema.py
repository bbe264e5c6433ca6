"""Column names, types and constants shared by every module."""

from __future__ import annotations

# A site is one position of one transcript.
SITE_KEY = ["transcript_id", "transcript_position"]
SAMPLE_SITE_KEY = ["sample_id", "transcript_id", "transcript_position"]

# Nine read measurements: dwell time, signal std and signal mean at positions -1, 0 and +1.
RAW_FEATURES = [f"feature_{i}" for i in range(1, 10)]

# Derived inputs of the 23-input logistic model, in model order after the nine raw means.
DERIVED_FEATURES = [
    "avg_dwell", "avg_std", "avg_mean",
    "ratio_dwell", "ratio_std", "ratio_mean",
    "range_dwell", "range_std", "range_mean",
    "dwell_x_mean", "std_x_mean",
    "dwell_sq", "mean_sq", "std_sq",
]
MODEL_FEATURES = RAW_FEATURES + DERIVED_FEATURES

# Small constant added to flank sums before dividing, as in the published feature recipe.
RATIO_EPSILON = 1e-8

# A site is called high-confidence when its score is strictly above this cutoff.
HIGH_CONFIDENCE_CUTOFF = 0.6

# JSON layout of one signal line: transcript -> position -> k-mer -> reads x 9.
SIGNAL_SCHEMA = "map<string,map<string,map<string,array<array<double>>>>>"

DEFAULT_SEED = 42
