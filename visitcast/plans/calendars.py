"""Date ranges for model training, evaluation and scoring."""

from dataclasses import dataclass

from visitcast.functions.periods import Period


@dataclass(frozen=True)
class Calendar:
    """A model's training, evaluation and scoring periods."""

    train: Period
    evaluate: Period
    score: Period


# Filtered by shard suffix. The purchase model is trained on January, and evaluated and scored on July.
PURCHASE_PERIODS = Calendar(
    train=Period("20170101", "20170131"),
    evaluate=Period("20170701", "20170801"),
    score=Period("20170701", "20170801"),
)

# Filtered by session date. The return-buyer models train on nine months, are evaluated on two and score the last.
RETURN_PERIODS = Calendar(
    train=Period("20160801", "20170430"),
    evaluate=Period("20170501", "20170630"),
    score=Period("20170701", "20170801"),
)
