"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, most_rows: int = 5000, texts: DataFrame | None = None) -> tuple[list, dict]:
    """About ``per_label`` rows (label, text) of every label, and the share of each label's rows that they are.

    ``rows`` has the label and the text, or a doc_id by which ``texts`` has it.
    Rows are chosen by a hash, so a rerun chooses the same. Rows with a NULL label,
    text or id are left out. Of more than 500 labels, the most frequent
    are used, and many labels have fewer rows each, so that all have about ``most_rows`` at most.
    """
    key = "text" if texts is None else "doc_id"
    usable = rows.select(label, key).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = usable.groupBy(label).count().orderBy(F.desc("count"), label).limit(500).collect()
    per_label = min(per_label, most_rows // max(1, len(counts)))
    shares = {r[label]: min(1.0, per_label / r["count"]) for r in counts}
    if not shares:
        return [], {}
    draw = F.pmod(F.xxhash64(key), F.lit(2**30)) / F.lit(float(2**30))
    wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    # More than twice the expected number can only come from rows that repeat very often.
    most = 2 * per_label * len(shares)
    chosen = usable.where(draw < F.element_at(wanted, F.col(label))).limit(most)
    if texts is not None:
        chosen = texts.select(key, "text").where("text is not null").join(F.broadcast(chosen), key).limit(most)
    return sorted(((r[label], r["text"]) for r in chosen.collect()), key=lambda x: (str(x[0]), x[1])), shares
