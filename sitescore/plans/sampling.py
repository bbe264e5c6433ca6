"""Training-set construction for the kernel models: an 80/20 gene split of the labelled
signal sites, seeded negative slices, the tuning sample and its folds; and the 70/30
gene split of the logistic model's design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling
from ..schema import RAW_FEATURES
from ..session import cut_lineage, scratch_path
from .gene_splits import gene_split, stored_splits
from .labelled import model_design_matrix
from .signals import label_signal_sites

SVM_TEST_FRACTION = 0.2
LOGISTIC_TEST_FRACTION = 0.3
SEED = 42
# Identity of a labelled signal-site row (repeated label rows are exact copies).
ROW_ID = ["line_id", "transcript_id", "transcript_position", "sequence", "gene_id"]
TRAINING_COLUMNS = ["line_id", "transcript_id", "transcript_position", "gene_id", "label",
                    *RAW_FEATURES]


def labelled_signal_rows(spark: SparkSession, base: str) -> DataFrame:
    """Labelled signal sites usable for training: non-null label and gene."""
    return label_signal_sites(spark, base).where(
        F.col("label").isNotNull() & F.col("gene_id").isNotNull())


def split_genes(spark: SparkSession, base: str, test_fraction: float = SVM_TEST_FRACTION,
                seed: int = SEED) -> DataFrame:
    genes = cut_lineage(labelled_signal_rows(spark, base).select("gene_id").distinct(), spark, "genes")
    return sampling.split_groups(genes, test_fraction, seed, "svm_split")


def marked_signal_rows(spark: SparkSession, base: str, seed: int = SEED, splits: str | None = None) -> DataFrame:
    """Labelled signal sites with their side of the stored gene split; ``splits`` is that table's folder.

    The sites are written first: splits, ranks and folds read them several times, the signal lines once.
    """
    rows = cut_lineage(labelled_signal_rows(spark, base), spark, "labelled_signal_rows")
    return sampling.attach_split(rows, gene_split(splits or scratch_path(spark, "gene-splits"), rows,
                                                  SVM_TEST_FRACTION, seed))


def train_test_gene_split_table(spark: SparkSession, base: str, splits: str | None = None) -> DataFrame:
    """Store the gene splits of the support-vector and the logistic job, and return the whole table."""
    splits = splits or scratch_path(spark, "gene-splits")
    genes = cut_lineage(labelled_signal_rows(spark, base).select("gene_id").distinct(), spark, "genes")
    for fraction in (SVM_TEST_FRACTION, LOGISTIC_TEST_FRACTION, SVM_TEST_FRACTION):
        gene_split(splits, genes, fraction, SEED)
    return stored_splits(spark, splits)


def gene_overlap_audit(spark: SparkSession, base: str) -> DataFrame:
    return sampling.overlap_audit(marked_signal_rows(spark, base))


def shuffled_negative_rank(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    negatives = cut_lineage(label_signal_sites(spark, base).where(F.col("label") == 0)
                            .select(*ROW_ID), spark, "negatives")
    ranked = sampling.shuffle_rank(negatives, ROW_ID, seed, "negatives")
    return ranked.select("line_id", "transcript_id", "transcript_position", "gene_id", "rank")


def first_negatives(spark: SparkSession, base: str, n: int = 16000) -> DataFrame:
    return sampling.take_first(shuffled_negative_rank(spark, base), n)


def last_negatives(spark: SparkSession, base: str, n: int = 16000) -> DataFrame:
    return sampling.take_last(shuffled_negative_rank(spark, base), n)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    marked = marked_signal_rows(spark, base)
    return marked.where(F.col("split") == "train")


def undersampled_training_set(spark: SparkSession, base: str, n: int = 16000,
                              side: str = "first", seed: int = SEED) -> DataFrame:
    rows = training_rows(spark, base).select(*TRAINING_COLUMNS, "sequence")
    out = sampling.undersample(rows, ROW_ID, n=n, side=side, seed=seed)
    return out.select(*TRAINING_COLUMNS)


def tuning_sample(spark: SparkSession, base: str, n: int = 5000) -> DataFrame:
    return undersampled_training_set(spark, base, n=n, side="first")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = SEED) -> DataFrame:
    rows = cut_lineage(tuning_sample(spark, base), spark, "tuning_sample")
    folded = sampling.stratified_folds(rows, ["line_id", "transcript_id",
                                              "transcript_position", "gene_id"], k, seed)
    return folded.select("line_id", "transcript_id", "transcript_position", "label", "fold")


def split_sites_by_gene(spark: SparkSession, base: str,
                        test_fraction: float = LOGISTIC_TEST_FRACTION, seed: int = SEED
                        ) -> DataFrame:
    design = model_design_matrix(spark, base)
    split = sampling.split_groups(design, test_fraction, seed, "logistic_split")
    return sampling.attach_split(design, split).select(
        "transcript_id", "transcript_position", "gene_id", "label", "split")
