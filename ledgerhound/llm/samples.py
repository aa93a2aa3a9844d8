"""Size-limited sampling of labelled text for training the lightweight classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, xxhash64

from ledgerhound.llm.columns import text_bytes
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join

# Every Nth example is held out to calibrate the fitted model.
CALIBRATION_STRIDE = 5


def collect_examples(
    examples: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> list[tuple[bytes, object]]:
    """Collect distinct (full text, label) pairs in hash order, up to ``max_rows`` and ``max_bytes``.

    Rows with no text or no label are dropped, and texts that exceed the remaining byte budget are skipped. If
    ``balanced``, labels are interleaved so that rare ones are represented. The sample is independent of partitioning.
    """
    labelled = examples.select(text_bytes().alias("raw"), col(label).alias("label"))
    labelled = labelled.filter("length(raw) > 0 AND label IS NOT NULL").withColumn(
        "draw", xxhash64("raw", "label")
    )
    sizes = labelled.select(
        "draw", "label", length("raw").alias("size"), lit(0).alias("turn")
    ).distinct()
    if balanced:
        # Hashes are uniform, so a row's hash estimates its rank within its label, which avoids a per-label sort.
        sizes = stage(sizes)
        sizes = lookup_join(
            sizes, stage(sizes.groupBy("label").count()), ["label"], spread="draw"
        )
        sizes = sizes.withColumn(
            "turn", (col("draw") / 2.0**64 + 0.5) * col("count")
        ).filter(f"turn <= {max_rows}")

    selected_hashes = []
    for row in sizes.orderBy("turn", "draw").take(max_rows):
        if row.size <= max_bytes:
            max_bytes -= row.size
            selected_hashes.append(f"{row.draw}L")
    if not selected_hashes:
        return []
    sampled_rows = (
        labelled.filter(f"draw IN ({', '.join(selected_hashes)})").distinct().collect()
    )
    return [
        (bytes(row.raw), row.label)
        for row in sorted(sampled_rows, key=lambda row: row.draw)
    ]


def split_train_calibration(examples: list) -> tuple[list, list]:
    """Split the examples into a training set and a calibration set."""
    train_set = [
        example
        for index, example in enumerate(examples, 1)
        if index % CALIBRATION_STRIDE
    ]
    return train_set, examples[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
