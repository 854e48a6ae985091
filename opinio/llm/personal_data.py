"""Personal data in texts: well-formed kinds by pattern, and further identifiers by bootstrapping.

1. *Seeds.*  E-mail addresses, IP addresses, card and phone numbers have a
   form that can be checked.  So have some access keys.
2. *Patterns.*  The words and signs right before an entity are its lexical
   pattern, such as ``token = "``.
3. *Graph.*  Patterns and the strings they precede form a bipartite graph.  A
   pattern scores by the share of its strings that are believed to be
   identifiers, and a string is believed in by its best patterns.  Scores are
   worked out by a few rounds of joins and groupings.
4. *Discovery.*  Patterns with a high score mark whatever identifier-like
   string follows them, whether or not its form is known.

Everything is made of built-in DataFrame functions, so no text leaves the JVM.
Text positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.session import work_root

# A kind's entities don't overlap. Possessive quantifiers and look-behinds only save time on long runs:
# matches are those of the plain patterns, leftmost and longest.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Strings that may be identifiers: letters, digits, - and _, with a digit.
CANDIDATE = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"
SHORTEST_CANDIDATE = 8
# Access keys of a known form, which are seeds too.
KEY_FORM = r"\A(?:AKIA[0-9A-Z]{16}|(?=[0-9]*[a-f])[0-9a-f]{32,64})\z"

KINDS = ["email", "ip", "card", "phone"]
FOUND = "key"

ROUNDS = 3
# A pattern needs so many different seeds and this score to find new identifiers.
LEAST_SEEDS = 3
LEAST_SCORE = 0.8
# Texts with discoveries up to this number are joined by a broadcast, more by a shuffle.
BROADCAST_TEXTS = 200_000

_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_ENTITY = "array<struct<kind:string,start:long,end:long,value:string,before:array<string>>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is an entity."""
    if kind == "ip":
        return match.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == FOUND:
        return F.length(match) >= SHORTEST_CANDIDATE
    return F.lit(True)


def _entities(text: Column, kind: str, pattern: str, sign: str) -> Column:
    """All entities of a kind with position, value and the last three words or signs before them.

    ``sign`` must occur in any match; texts without it aren't searched.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        before = F.regexp_extract_all(F.lower(F.substring(part["gap"], -80, 80)), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"),
                                      F.lit(0))
        entity = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["match"])).alias("end"),
                          part["match"].alias("value"), F.slice(before, F.greatest(F.size(before) - 2, F.lit(1)), 3)
                          .alias("before"))
        keep = part["match"].isNotNull() & _holds(kind, part["match"])
        return F.struct((start + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
                        F.when(keep, F.concat(done["found"], F.array(entity))).otherwise(done["found"]).alias("found"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_ENTITY).alias("found"))
    return F.when(text.rlike(sign), F.aggregate(parts, begin, step)["found"]).otherwise(F.array().cast(_ENTITY))


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_known`` (entities of the well-formed kinds) and ``_candidates`` (strings that may be identifiers)."""
    column = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(_entities(column, "email", EMAIL, "@"), _entities(column, "ip", IP, r"[0-9]\.[0-9]"),
                     _entities(column, "card", CARD, r"[0-9][ -]?[0-9]"), _entities(column, "phone", PHONE, r"\+[0-9]"))
    found = docs.withColumn("_known", known).withColumn("_candidates", _entities(column, FOUND, CANDIDATE, "[0-9]"))
    free = F.filter("_candidates", lambda c: ~F.exists(
        "_known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return found.withColumn("_candidates", free)


def score_patterns(entities: DataFrame) -> DataFrame:
    """``pattern, score``: patterns that mark identifiers, from rows of ``value, seed, before``."""
    patterns = F.array(*[F.when(F.size("before") >= n, F.array_join(F.slice("before", -n, n), " ")) for n in (2, 3)])
    graph = (entities.select("value", "seed", F.explode(patterns).alias("pattern")).where("pattern is not null")
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint())
    belief = F.col("seed").cast("double")
    scored = graph.withColumn("belief", belief)
    for step in range(ROUNDS):
        # One more string is counted against each pattern, so that a few seeds alone don't make it certain.
        patterns = scored.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + F.lit(0.5))).alias("score"),
                                                 F.count_if("seed").alias("seeds"))
        if step < ROUNDS - 1:
            strong = patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE / 2))
            values = (graph.join(strong, "pattern").groupBy("value").agg(F.max("score").alias("best")))
            scored = graph.join(values, "value", "left").withColumn(
                "belief", F.greatest(belief, F.coalesce("best", F.lit(0.0)))).checkpoint()
    return patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("pattern", "score")


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``spans``: kind, start and end of all personal data, by position.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``key``, the
    identifiers of the method's own.  Null and empty texts have an empty list.
    Copies of a text have equal spans.  A column called ``spans`` is replaced.
    """
    work_root(docs.sparkSession)  # where checkpoints go
    keep = [c for c in (docs.columns if keep is None else keep) if c != "spans"]
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_kept") if keep else F.lit(None).alias("_kept"),
                        F.col(f"`{text}`").alias("_text"), F.xxhash64(text).alias("_key"))
    found = find_entities(texts, "_text")
    seen = F.concat(F.transform("_known", lambda e: F.struct(e["value"].alias("value"), F.lit(True).alias("seed"),
                                                             e["before"].alias("before"), e["start"].alias("start"),
                                                             e["end"].alias("end"), F.lit(False).alias("new"))),
                    F.transform("_candidates", lambda e: F.struct(
                        e["value"].alias("value"), e["value"].rlike(KEY_FORM).alias("seed"), e["before"].alias("before"),
                        e["start"].alias("start"), e["end"].alias("end"), F.lit(True).alias("new"))))
    entities = found.select("_key", F.explode(seen).alias("e")).select("_key", "e.*").checkpoint()
    marked = score_patterns(entities)
    strings = entities.where("new")
    by_pattern = F.explode(F.array(*[F.array_join(F.slice("before", -n, n), " ") for n in (2, 3)]))
    discovered = (strings.where("size(before) >= 2").select("_key", "start", "end", by_pattern.alias("pattern"))
                  .join(marked, "pattern", "left_semi").select("_key", "start", "end")
                  .union(strings.where("seed").select("_key", "start", "end")))
    more = discovered.groupBy("_key").agg(F.collect_set(F.struct(
        F.lit(FOUND).alias("kind"), "start", "end")).alias("_more")).checkpoint()
    if more.count() <= BROADCAST_TEXTS:
        more = F.broadcast(more)
    known = F.transform("_known", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"),
                                                     e["end"].alias("end")))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate([*KINDS, FOUND]) for x in (kind, i)])
    in_order = F.transform(F.array_sort(F.transform(
        F.concat(known, F.coalesce("_more", F.array().cast("array<struct<kind:string,start:long,end:long>>"))),
        lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"),
                           s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    spanned = find_entities(texts, "_text").join(more, "_key", "left").select("_kept", in_order.alias("spans"))
    return spanned.select(*[F.col("_kept")[c].alias(c) for c in keep], "spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<email>``; spans that overlap are replaced together."""
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(out, done["out"]).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)
