"""Classifier score expressions over ``array<double>`` logits.

Softmax and log-softmax use the log-sum-exp shift, so scores in the
thousands stay finite. The asymmetric focal loss with label smoothing
follows

    p = softmax(z)    l = log p    t[c] = eps/K + (1 - eps if c = y else 0)
    loss = -t[y] (1 - p[y])^gamma_pos l[y] - sum_{c != y} t[c] p[c]^gamma_neg l[c]

with K the logits length. A term whose probability is exactly 0 contributes 0
because ``l`` stays finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.vectors import with_scalar

GAMMA_POS = 0.0
GAMMA_NEG = 2.0
EPSILON = 0.1

# Report glyphs: the true-class marker and one bar block.
TRUE_MARK = "★"
BAR_BLOCK = "█"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def max_logit(z) -> Column:
    return F.array_max(_c(z))


def exp_sum(z) -> Column:
    """``sum(exp(z - max z))``; at least 1 for any non-empty vector."""
    z = _c(z)
    shifted = with_scalar(z, F.array_max(z), lambda x, m: F.exp(x.cast("double") - m))
    return F.aggregate(shifted, F.lit(0.0), lambda acc, e: acc + e)


def softmax(z) -> Column:
    z = _c(z)
    ms = F.struct(F.array_max(z).alias("m"), exp_sum(z).alias("s"))
    return with_scalar(z, ms, lambda x, v: F.exp(x.cast("double") - v["m"]) / v["s"])


def log_softmax(z) -> Column:
    z = _c(z)
    ms = F.struct(F.array_max(z).alias("m"), F.log(exp_sum(z)).alias("ls"))
    return with_scalar(z, ms, lambda x, v: x.cast("double") - v["m"] - v["ls"])


def argmax(z) -> Column:
    """Index from 0 of the largest value, the smallest index on ties."""
    z = _c(z)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def confidence(z) -> Column:
    """Softmax probability of the largest logit: ``1 / sum(exp(z - max z))``."""
    return F.lit(1.0) / exp_sum(z)


def smoothed_targets(label, k, eps: float = EPSILON) -> Column:
    """``eps/K + (1 - eps)`` at the label; null for a label outside 0..K-1."""
    y = _c(label)
    k = F.lit(k) if isinstance(k, int) else _c(k)
    t = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.lit(eps) / k + F.when(i == y, F.lit(1.0 - eps)).otherwise(F.lit(0.0)),
    )
    return F.when((y >= 0) & (y < k), t)


def asymmetric_loss(z, label, gamma_pos: float = GAMMA_POS, gamma_neg: float = GAMMA_NEG,
                    eps: float = EPSILON) -> Column:
    """Per-row asymmetric focal loss with label smoothing (see module doc)."""
    z = _c(z)
    y = _c(label)
    k = F.size(z)
    cells = F.arrays_zip(softmax(z).alias("p"), log_softmax(z).alias("l"), F.sequence(F.lit(0), k - 1).alias("i"))

    def term(acc, c):
        t = F.lit(eps) / k + F.when(c["i"] == y, F.lit(1.0 - eps)).otherwise(F.lit(0.0))
        focus = F.when(c["i"] == y, F.pow(F.lit(1.0) - c["p"], F.lit(gamma_pos))).otherwise(F.pow(c["p"], F.lit(gamma_neg)))
        return acc + t * focus * c["l"]

    return -F.aggregate(cells, F.lit(0.0), term)


def nll(z, label) -> Column:
    """Cross-entropy of one row: ``-log softmax(z)[label]``, computed stably."""
    z = _c(z)
    y = _c(label)
    return F.log(exp_sum(z)) + F.array_max(z) - F.get(z, y).cast("double")


def report_line(is_true, rank, name, probability) -> Column:
    """One printable line of a top-k report.

    marker, rank, the name padded to 20 characters (never cut), a bar of
    ``floor(p * 30)`` blocks and the percentage right-aligned in 6 characters.
    """
    marker = F.when(_c(is_true), F.lit(TRUE_MARK)).otherwise(F.lit(" "))
    name = F.coalesce(_c(name), F.lit(""))
    padded = F.when(F.length(name) >= 20, name).otherwise(F.rpad(name, 20, " "))
    bar = F.repeat(F.lit(BAR_BLOCK), F.floor(_c(probability) * 30).cast("int"))
    pct = F.lpad(F.format_string("%.2f%%", _c(probability) * 100), 6, " ")
    pct = F.when(F.length(F.format_string("%.2f%%", _c(probability) * 100)) >= 6,
                 F.format_string("%.2f%%", _c(probability) * 100)).otherwise(pct)
    return F.concat(marker, F.lit(" "), _c(rank).cast("string"), F.lit(". "), padded, F.lit(" "), bar, F.lit(" "), pct)
