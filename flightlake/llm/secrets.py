"""Finding secrets in texts by known forms and by how random a string's characters look.

Passwords, tokens and keys in known forms are found by pattern. Other strings without spaces
are read by two first-order Markov models of characters, one of random strings and one of
ordinary words and identifiers. A string whose log-likelihood ratio is high enough is a secret
too. Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each kind's pattern, the group whose length counts, and the fewest characters it may have.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Only texts that match these are cut up; a run of hex digits is found whole or not at all.
_WORTH_CUTTING = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}

UNBROKEN = r"[A-Za-z0-9+/_.=-]+"
RANDOM_LENGTH = 20
# Natural logarithm of how much likelier a string must be under the random model.
RANDOM_RATIO = 25.0
# Rows per label that the models are trained on, and the documents that ordinary ones come from.
SAMPLE_ROWS = 20_000
SAMPLE_DOCUMENTS = 2_000
_CODES = 128
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def labelled_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = SAMPLE_DOCUMENTS,
                     rows: int = SAMPLE_ROWS) -> DataFrame:
    """(value, random) rows to train on, at most about ``rows`` of each label.

    Random strings are digests written in base 64, base 36 and base 16. Ordinary ones are the
    unbroken strings of about ``documents`` documents, chosen by a hash of ``key``, alone and
    joined as in names, paths and addresses; those that hold a long run of digits are left out.
    """
    digest = F.sha2(F.col("id").cast("string"), 512)
    base36 = F.concat(*[F.conv(F.substring(digest, at, 12), 16, 36) for at in (1, 13, 25, 37)])
    made = F.when(F.col("id") % 3 == 0, F.substring(F.base64(F.unhex(digest)), 1, 40)).when(
        F.col("id") % 3 == 1, base36).otherwise(F.substring(digest, 1, 40))
    random = docs.sparkSession.range(rows).select(made.alias("value"), F.lit(True).alias("random"))
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64(F.lit("secrets"), key), F.lit(max(total, 1))) < documents)
    words = F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNBROKEN), F.lit(0)))
    plain = F.filter(words, lambda word: ~word.rlike("[0-9a-f]{12}|[0-9]{5}|[0-9A-Z]{12}"))
    pair = F.arrays_zip(F.slice(plain, 1, F.greatest(F.size(plain) - 1, F.lit(0))).alias("a"),
                        F.slice(plain, 2, F.greatest(F.size(plain) - 1, F.lit(0))).alias("b"))
    signs = F.array(*[F.lit(sign) for sign in "_-./="])
    joined = F.transform(pair, lambda p, at: F.concat(p["a"], F.element_at(signs, F.pmod(at, F.lit(5)) + 1), p["b"]))
    ordinary = (chosen.select(F.explode(F.concat(plain, joined)).alias("value")).distinct()
                .orderBy(F.xxhash64("value")).limit(rows).select("value", F.lit(False).alias("random")))
    return random.unionByName(ordinary)


def _steps(value: Column) -> Column:
    """Each character's code with that of the one before, 0 at the start, as one number."""
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(_CODES - 1)))
    before = F.slice(F.concat(F.array(F.lit(0)), codes), 1, F.size(codes))
    return F.zip_with(before, codes, lambda a, b: a * _CODES + b)


def train_ratios(samples: DataFrame) -> list[float]:
    """The log ratio of both models' probabilities for every pair of characters, from (value, random) rows.

    Pairs never seen count as seen a little in both models. Without samples all ratios are 0.
    """
    pairs = (samples.where("value <> ''").select("random", F.explode(_steps(F.col("value"))).alias("step"))
             .groupBy("random", "step").count())
    seen: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for row in pairs.collect():  # at most two rows per pair of characters
        seen[bool(row["random"])][row["step"]] = row["count"]
    alphabet = sorted({step % _CODES for counts in seen.values() for step in counts})
    totals = {label: [0.0] * _CODES for label in seen}
    for label, counts in seen.items():
        for step, n in counts.items():
            totals[label][step // _CODES] += n

    def chance(label: bool, step: int) -> float:
        return (seen[label].get(step, 0) + 0.5) / (totals[label][step // _CODES] + 0.5 * len(alphabet))

    ratios = [0.0] * (_CODES * _CODES)
    for before in [0, *alphabet]:
        for code in alphabet:
            step = before * _CODES + code
            ratios[step] = math.log(chance(True, step) / chance(False, step))
    return ratios


def _placed(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the leftmost matches whose ``group`` has ``least`` characters or more."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What stands before each match; adding up the lengths of both gives the places.
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(F.slice(between, 1, F.size(found)), F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"), F.transform(kept, F.length).alias("counted"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + part["size"]).alias("end"))
        return F.struct((start + part["size"]).alias("at"), F.when(
            part["counted"] >= least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, nothing, add, lambda last: last["spans"])


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with ``known`` and ``spans``: arrays of (start, kind, end), by start, then kind.

    Places count characters from 0, the end not included. ``known`` holds the secrets in a form
    of ``KNOWN_FORMS``, whose position there is their ``kind``; ``spans`` adds the strings of
    ``RANDOM_LENGTH`` characters or more that look random and overlap none of the known ones.
    Null and empty texts have none. Existing columns of these names are replaced; rows are
    neither dropped nor merged.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast(_SPANS)
    known = [F.when(whole.rlike(_WORTH_CUTTING.get(name, pattern)),
                    _placed(whole, _WORTH_CUTTING.get(name, pattern), group, least, kind)).otherwise(empty)
             for kind, (name, (pattern, group, least)) in enumerate(KNOWN_FORMS.items())]
    unbroken = rf"{UNBROKEN[:-1]}{{{RANDOM_LENGTH},}}"
    model = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.element_at(model, step + 1))

    strings = F.regexp_extract_all(whole, F.lit(unbroken), F.lit(0))
    placed = _placed(whole, unbroken, 0, RANDOM_LENGTH, len(KNOWN_FORMS))
    scored = F.arrays_zip(placed.alias("span"), F.transform(strings, ratio).alias("ratio"))
    likely = F.transform(F.filter(scored, lambda s: s["ratio"] >= RANDOM_RATIO), lambda s: s["span"])
    found = docs.withColumn("known", F.array_sort(F.concat(*known)))
    apart = F.filter(F.col("__likely"), lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return (found.withColumn("__likely", F.when(whole.rlike(unbroken), likely).otherwise(empty))
            .withColumn("spans", F.array_sort(F.concat("known", apart))).drop("__likely"))


def count_kind(spans: str, name: str) -> Column:
    """How many of the spans have the named kind."""
    kind = list(KNOWN_FORMS).index(name)
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written_spans(spans: str) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(name) for name in (*KNOWN_FORMS, "random")])
    return F.array_join(F.transform(spans, lambda s: F.concat(
        F.element_at(names, s["kind"] + 1), F.lit(":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string"))), ",")
