"""Personal data by boosted trees over candidate spans, in DataFrame operations only.

Strict formats (email, IP address, card and phone number) are always redacted. Beyond
them, broad patterns propose addresses, and every part of a run of numbers that could be a
card or phone number, so parts overlap. A gradient-boosted classifier learns from the
strict matches, also rewritten as people write such numbers at home, what these data look
like in format and surroundings. What it has not been shown is unlabelled, not clean: the
threshold follows from the scores of matches alone, each by trees that did not see its text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blazeline.llm.common import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
# A run of characters is entered at its start only, so long runs cost one look, not one a character.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BROAD = {
    "email": r"(?:(?<![^\s@<>(),;:\"])|\G)[^\s@<>(),;:\"]++@[^\s@<>(),;:\"]*[^\s@<>(),;:\".]",
    "number": r"(?<![0-9+(])[+(]{0,2}+[0-9][\x20()./0-9-]{5,}[0-9]",
}
PROPOSED = ("email", "card", "phone")   # every IP address has the strict format
CONTEXT = {
    "email": r"(?i)(mail|address|contact|write)[^\p{L}]*(\p{L}{1,3}[^\p{L}]+)?$",
    "card": r"(?i)(card|visa|credit|debit|pay\p{L}*)[^\p{L}]*(\p{L}{1,3}[^\p{L}]+)?$",
    "phone": r"(?i)(phone|tel|call|cell|mobile|fax|ring|text|reach|contact)[^\p{L}]*(\p{L}{1,3}[^\p{L}]+)?$",
}
DIGITS = {"card": (14, 19), "phone": (7, 15)}

TREES, DEPTH = 12, 4
LIKELY = 0.5                # least probability of personal data that is redacted


def find_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of each pattern in ``texts(key, text)`` with their places and surroundings.

    Returns ``key, kind, start, end`` (code points, end exclusive), ``match``, ``before``
    and ``after``. Repeated keys stand for the same text.
    """
    def pieces(kind: str, pattern: str) -> Column:
        zipped = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("m"),
                              F.split("text", pattern).alias("p"))
        return F.transform(zipped, lambda z, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), z["m"].alias("match"), F.length(z["p"]).alias("gap"),
            F.right(z["p"], F.lit(24)).alias("before"), F.left(z["p"], F.lit(8)).alias("first")))

    rows = (texts.select("key", F.explode(F.concat(*[pieces(k, p) for k, p in patterns.items()])).alias("s"))
            .select("key", "s.*").dropDuplicates(["key", "kind", "i"]))
    order = Window.partitionBy("key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(order)
    return (rows.withColumn("end", end).withColumn("after", F.lead("first").over(order)).where("match is not null")
            .select("key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", F.lit(""))


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _octets(text: Column) -> Column:
    """Whether a text is made of four numbers of at most 255."""
    plain = F.transform(F.split(text, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    low = F.forall(plain, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    return text.rlike(r"^[0-9]+(\.[0-9]+){3}$") & low


def strict_spans(texts: DataFrame) -> DataFrame:
    """``key, kind, start, end, match, before, after`` of all data in the strict formats."""
    match, count = F.col("match"), F.length(_digits(F.col("match")))
    valid = (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", _octets(match))
             .when(F.col("kind") == "card", count.between(14, 19) & luhn(match)).otherwise(count.between(10, 15)))
    return find_spans(texts, STRICT).where(valid)


def number_parts(runs: DataFrame) -> DataFrame:
    """Parts of each run that begin and end with a group of digits and hold 7 to 19 digits.

    A part has at most 19 groups, so their number grows with the length of the run. Adds
    ``more_before`` and ``more_after``: whether the run goes on at that side.
    """
    fewest, most = DIGITS["phone"][0], DIGITS["card"][1]
    digit = lambda c: c.between("0", "9")
    chars, groups = F.col("_chars"), F.col("_groups")
    at = F.sequence(F.lit(0), F.size(chars) - 1)
    first = F.filter(at, lambda i: digit(F.get(chars, i)) & ((i == 0) | ~digit(F.get(chars, i - 1))))
    last = F.filter(at, lambda i: digit(F.get(chars, i)) & ((i == F.size(chars) - 1) | ~digit(F.get(chars, i + 1))))

    def part(i: Column, j: Column) -> Column:
        begin, end = F.get(groups, i)["first"], F.get(groups, j)["last"] + 1
        opened = F.when(begin == 0, 0).when(F.get(chars, begin - 1).isin("(", "+"), 1).otherwise(0)
        return F.struct((begin - opened).alias("begin"), end.alias("stop"), (i > 0).alias("more_before"),
                        (j < F.size(groups) - 1).alias("more_after"),
                        F.array_join(F.slice(chars, begin - opened + 1, end - begin + opened), "").alias("part"))

    numbers = F.sequence(F.lit(0), F.size(groups) - 1)
    parts = F.flatten(F.transform(numbers, lambda i: F.transform(
        F.sequence(i, F.least(i + most - 1, F.size(groups) - 1)), lambda j: part(i, j))))
    return (runs.withColumn("_chars", F.split("match", ""))
            .withColumn("_groups", F.arrays_zip(first.alias("first"), last.alias("last")))
            .select("key", "start", "before", "after", F.explode(parts).alias("p"))
            .where(F.length(_digits(F.col("p.part"))).between(fewest, most))
            .select("key", (F.col("start") + F.col("p.begin")).alias("start"), (F.col("start") + F.col("p.stop")).alias("end"),
                    F.col("p.part").alias("match"), "before", "after", "p.more_before", "p.more_after"))


def candidate_spans(texts: DataFrame) -> DataFrame:
    """Proposed spans with one row for each kind that they could be."""
    found = find_spans(texts, BROAD)
    parts = number_parts(found.where("kind = 'number'"))
    count = F.length(_digits(F.col("match")))
    kinds = F.array_compact(F.array(*[F.when(count.between(*DIGITS[k]), k) for k in ("card", "phone")]))
    whole = found.where("kind = 'email'").withColumns({"more_before": F.lit(False), "more_after": F.lit(False)})
    return whole.unionByName(parts.withColumn("kind", F.explode(kinds)))


def rewritten(strict: DataFrame) -> DataFrame:
    """Strict matches as positive examples, phone numbers without their country code.

    They are written with the usual separators, each once in its own surroundings and once
    without words before it, as the second number of a list has none.
    """
    groups = F.slice(F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0)), 2, 19)
    area, rest = F.get(groups, F.lit(0)), F.slice(groups, 2, 19)
    home = F.array(*[F.array_join(groups, mark) for mark in (" ", "-", ".")],
                   F.concat(F.lit("("), area, F.lit(") "), F.array_join(rest, "-")),
                   F.concat(F.lit("0"), F.array_join(groups, " ")), F.concat(F.lit("0"), area, F.lit("/"), F.array_join(rest, " ")))
    spaced = F.regexp_replace("match", "[ -]", F.lit(""))
    by_four = F.rtrim(F.regexp_replace(spaced, "([0-9]{4})", F.lit("$1 ")))
    forms = (F.when((F.col("kind") == "phone") & (F.size(groups) > 1), home)
             .when(F.col("kind") == "card", F.array(spaced, by_four, F.replace(by_four, F.lit(" "), F.lit("-"))))
             .when(F.col("kind") == "email", F.array("match")))
    return (strict.withColumn("match", F.explode(forms)).withColumn("before", F.explode(F.array("before", F.lit(" "))))
            .withColumns({"more_before": F.lit(False), "more_after": F.lit(False)}))


def add_features(spans: DataFrame) -> DataFrame:
    """Format and surroundings of spans as numbers, in columns ``f_...``."""
    match, kind = F.col("match"), F.col("kind")
    count = lambda pattern: F.regexp_count(match, F.lit(pattern))
    group = lambda pattern: F.length(F.regexp_extract(match, pattern, 1))
    features = {
        "length": F.length(match), "digits": count("[0-9]"), "groups": count("[0-9]+"), "letters": count(r"\p{L}"),
        "first": group("^[^0-9]*([0-9]+)"), "last": group("([0-9]+)$"), "dots": count(r"\."), "dashes": count("-"),
        "spaces": count(" "), "brackets": count("[()]"), "slashes": count("/"),
        "luhn": (kind == "card") & luhn(match),  # tells a card from its neighbours, so only phones look at these
        "more_before": (kind == "phone") & F.col("more_before"), "more_after": (kind == "phone") & F.col("more_after"),
        "domain": match.rlike(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$"),
        "glued_before": ~F.col("more_before") & F.col("before").rlike(r"[\p{L}\p{N}_#$]$"),
        "glued_after": ~F.col("more_after") & F.coalesce(F.col("after").rlike(r"^[\p{L}\p{N}_%]"), F.lit(False)),
        **{"named_" + k: F.col("before").rlike(pattern) for k, pattern in CONTEXT.items()},
        **{"is_" + k: kind == k for k in PROPOSED},
    }
    return spans.select("key", "kind", "start", "end", *[
        F.coalesce(c.cast("double"), F.lit(0.0)).alias("f_" + n) for n, c in features.items()])


def apart_from(spans: DataFrame, taken: DataFrame) -> DataFrame:
    """``spans`` that share no character with a span in ``taken``; one sort for each text."""
    both = spans.withColumn("_taken", F.lit(False)).unionByName(
        taken.select("key", "start", "end", F.lit(True).alias("_taken")), allowMissingColumns=True)
    by_start = Window.partitionBy("key").orderBy("start")
    ended = F.max(F.when(F.col("_taken"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    begun = F.min(F.when(F.col("_taken"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (begun.isNull() | (begun >= F.col("end")))
    return both.withColumn("_free", free).where("_free and not _taken").drop("_free", "_taken")


def select_candidates(candidates: DataFrame, strict: DataFrame) -> DataFrame:
    """``key, kind, start, end`` of the candidates that the trees redact beside the strict spans.

    If a matched span is found as such with probability c, and a candidate looks matched
    with probability p, then it is personal data with probability p / c, whatever the
    share of such data among the candidates.
    """
    key = ["key", "kind", "start", "end"]
    free = add_features(apart_from(candidates, strict)).withColumn("label", F.lit(0.0))
    shown = add_features(rewritten(strict)).withColumn("label", F.lit(1.0))
    names = [c for c in free.columns if c.startswith("f_")]
    rows = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(free.unionByName(shown))
                       .select(*key, "label", "features"), "pii-candidates")
    if rows.select("label").distinct().count() < 2:
        return rows.select(*key).limit(0)  # nothing to tell apart
    classifier = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3)
    p = vector_to_array("probability")[1]
    # Each half of the texts is scored by trees that saw only the other, so every match calibrates.
    half = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2))
    scored = [classifier.fit(rows.where(half != i)).transform(rows.where((half == i) & (F.col("label") == 1)))
              for i in (0, 1) if rows.where(half != i).select("label").distinct().count() == 2]
    model = classifier.fit(rows)
    unseen = reduce(DataFrame.unionByName, scored) if scored else model.transform(rows.where("label = 1"))
    found = unseen.groupBy("kind").agg(F.avg(p).alias("c"))  # a row for each kind
    chosen = (model.transform(rows.where("label = 0")).join(F.broadcast(found), "kind")
              .where(p >= LIKELY * F.col("c")))
    # Of a span and its parts, the whole is redacted.
    before = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    return (chosen.withColumn("_reached", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > _reached").select(*key))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs(doc_id, text)``, one row per document.

    A null text has none. Rows with equal id and text get equal results. Texts of any
    length are searched whole. Spans that the trees add may overlap each other.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(key.alias("key"), "text")
    strict = materialize(strict_spans(texts), "pii-strict")
    added = select_candidates(candidate_spans(texts), strict)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    both = strict.select(added.columns).withColumn("base", F.lit(True)).unionByName(added.withColumn("base", F.lit(False)))
    span = F.struct("start", rank.alias("rank"), "end")
    per_text = both.groupBy("key").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias("n_" + k) for k in KINDS],
        F.collect_list(F.when(F.col("base"), span)).alias("strict"), F.collect_list(span).alias("all"))
    joined = docs.select("doc_id", key.alias("key")).join(per_text, "key", "left")
    return joined.select(
        "doc_id", *[F.coalesce("n_" + k, F.lit(0).cast("long")).alias("n_" + k) for k in KINDS],
        F.sha2(F.coalesce(_listed("strict"), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed("all"), F.lit("")).alias("spans"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
