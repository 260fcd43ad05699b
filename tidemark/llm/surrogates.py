"""Replace personal data by surrogates of the same type and format, with column expressions only.

Every detected entity has a canonical form: a phone or card number its digits,
anything else its lower-case text.  All mentions of one entity get the same
surrogate, so references stay intact.  Surrogates are derived with a secret key
and keep the entity's layout, character classes and script; first names keep their
gender.  First names and surnames are entities of their own, so "Mr. Doe" stays
the same person as "Mr. John Doe".  A table of all distinct entities checks that no two share a surrogate
and that none equals a real entity; whoever loses a clash draws again.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import unused
from tidemark.sources.stages import write_once

# Type, pattern, and how many leading characters of the canonical form stay.
ENTITY_TYPES = (
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+", 0),
    ("password", r"\b(?i:password)=\S+", 9),
    ("token", r'\b(?i:token = "[0-9a-f]{16,}")', 9),
    ("access_key", r"\b(?i:AKIA[0-9A-Z]{16})\b", 4),
    ("phone", r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}\b", 1),
    ("card", r"(?<![\w.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\b", 1),
    ("ip", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)", 0),
    ("man", r"(?iu:\bMr\.?|\bHerr|\bSeñor|\bMonsieur|(?<!\p{L})Господин) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?", 0),
    ("woman", r"(?iu:\bMrs\.?|\bMs\.?|\bFrau|\bSeñora|\bMadame|(?<!\p{L})Госпожа) \p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?", 0),
)
# First names by gender and script.
FIRST_NAMES = {
    ("man", "latin"): ("Adam", "Boris", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan"),
    ("woman", "latin"): ("Alma", "Clara", "Diana", "Elena", "Flora", "Greta", "Irma", "Julia"),
    ("man", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Олег"),
    ("woman", "cyrillic"): ("Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Ольга", "Софья"),
}
# Syllables of invented surnames by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze", "lu", "ra"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "лу", "ра"),
}
# Every entity holds one of these texts in some letter case, or one of these shapes, which are quick to look for.
SIGNS = ("@", "password=", 'token = "', "akia", "herr", "señor", "monsieur", "frau", "madame", "господин", "госпожа")
SHAPES = r"\+[0-9]|[0-9]{4}[ -]?[0-9]{4}|[0-9]\.[0-9]{1,3}\.[0-9]|\b[Mm](?:[Rr][Ss]?|[Ss])\.? \p{Lu}"
# What entities other than mail addresses begin with; spares trying each pattern at every character.
_BEGINS = r"(?=[pPtT+aA0-9mMhHsSfFгГ])(?<!\w)"
_ANY = f"(?:{ENTITY_TYPES[0][1]})|{_BEGINS}(?:{'|'.join(f'(?:{pattern})' for _, pattern, _ in ENTITY_TYPES[1:])})"
_DIGITS_ONLY = ("phone", "card")
# Draws before a surrogate may be longer than its entity.
_SAME_LENGTH = 3
_NAMES = ("man", "woman")
SURNAME = "surname"


def may_hold_entities(text: Column) -> Column:
    """False only for texts without any entity, such as NULL."""
    # An array of one, so that the lower-case text is made once.
    signs = F.exists(F.array(F.lower(text)), lambda lower: reduce(or_, (lower.contains(sign) for sign in SIGNS)))
    return F.coalesce(signs | text.rlike(SHAPES), F.lit(False))


def _kind(mention: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern, _ in reversed(ENTITY_TYPES):
        kind = F.when(mention.rlike(rf"\A(?:{pattern})\z"), name).otherwise(kind)
    return F.coalesce(kind, F.lit("token"))


def _parts(kind: Column, mention: Column) -> Column:
    """The entities of a mention in order: first name and surname of a person, anything else as a whole."""
    part = lambda kind, text: F.struct(kind.alias("kind"), text.alias("text"))
    names = F.split(mention, " ")
    surname = part(F.lit(SURNAME), F.element_at(names, -1))
    person = F.when(F.size(names) > 2, F.array(part(kind, F.get(names, F.lit(1))), surname)).otherwise(F.array(surname))
    return F.when(kind.isin(*_NAMES), person).otherwise(F.array(part(kind, mention)))


def _canonical(kind: Column, text: Column) -> Column:
    return F.when(kind.isin(*_DIGITS_ONLY), F.regexp_replace(text, r"\D", "")).otherwise(F.lower(text))


def _draw(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number from 0 up."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _pick(values: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (number % len(values)).cast("int"))


def _kept(kind: Column) -> Column:
    """How many leading characters of an entity of this kind stay."""
    kept = F.lit(0)
    for name, _, n in ENTITY_TYPES:
        kept = F.when(kind == name, n).otherwise(kept)
    return kept


def _surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """A surrogate for the canonical form ``entity``, of the same shape."""
    kept = _kept(kind)
    # The last two parts of a mail domain stay, so that it remains a domain of the same kind.
    end = F.when(kind == "email", F.length(entity) - F.length(F.regexp_extract(entity, r"[^.@]+\.[^.@]+\z", 0))).otherwise(F.length(entity))

    def character(i: Column) -> Column:
        c, n = F.substring(entity, i, F.lit(1)), _draw(key, kind, entity, attempt, i)
        letters = F.when(c.rlike("[а-я]"), F.substring(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), (n % 27 + 1).cast("int"), F.lit(1))).otherwise(
            F.substring(F.lit("abcdef"), (n % 6 + 1).cast("int"), F.lit(1))
        )
        wide = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (n % 26 + 1).cast("int"), F.lit(1))
        letters = F.when(kind.isin("password", "token") | c.rlike("[а-я]"), letters).otherwise(wide)
        changed = F.when(c.rlike(r"\d"), (n % 10).cast("string")).when(c.rlike(r"\p{L}"), letters).otherwise(c)
        return F.when((i <= kept) | (i > end), c).otherwise(changed)

    # A shape that offers too few surrogates, or none, gets a letter longer with every further draw.
    extra = lambda i: F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (_draw(key, kind, entity, attempt, F.lit("extra"), i) % 26 + 1).cast("int"), F.lit(1))
    longer = F.when(attempt >= _SAME_LENGTH, F.array_join(F.transform(F.sequence(F.lit(1), attempt - _SAME_LENGTH + 1), extra), "")).otherwise("")
    longer = F.when(kind.isin(*_DIGITS_ONLY), "").otherwise(longer)
    spelled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), character), "")
    spelled = F.concat(F.substring(spelled, F.lit(1), kept), longer, F.substring(spelled, kept + 1, F.length(spelled)))

    def octet(part: Column, i: Column) -> Column:
        n = _draw(key, kind, entity, attempt, i)
        return F.when((F.length(part) == 3) | (attempt >= _SAME_LENGTH), 100 + n % 156).when(F.length(part) == 2, 10 + n % 90).otherwise(n % 10).cast("string")

    address = F.array_join(F.transform(F.split(entity, r"\."), octet), ".")

    def name(script: str) -> Column:
        # Each further draw adds a syllable, so that there are always enough names.
        length = F.when(kind == SURNAME, 4 + attempt).otherwise(attempt)
        syllable = lambda i: _pick(SYLLABLES[script], _draw(key, kind, entity, attempt, i))
        rest = F.when(length > 0, F.array_join(F.transform(F.sequence(F.lit(1), length), syllable), "")).otherwise("")
        first = lambda gender: _pick(FIRST_NAMES[gender, script], _draw(key, kind, entity, attempt, F.lit("first")))
        begun = F.when(kind == "man", first("man")).when(kind == "woman", first("woman")).otherwise("")
        return F.lower(F.concat(begun, rest))

    named = F.when(entity.rlike("[а-я]"), name("cyrillic")).otherwise(name("latin"))
    return F.when(kind.isin(*_NAMES, SURNAME), named).when(kind == "ip", address).otherwise(spelled)


def _rendered(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the layout and letter case of a mention."""

    # A longer surrogate has its further letters where those begin that change.
    longer = F.when(kind.isin(*_DIGITS_ONLY), 0).otherwise(F.length(surrogate) - F.length(mention))

    def character(place: Column) -> Column:
        i = place
        c = F.substring(mention, F.greatest(i - longer, F.least(i, _kept(kind) + 1)), F.lit(1))
        at = F.when(kind.isin(*_DIGITS_ONLY), F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), r"\D", ""))).otherwise(i)
        new = F.substring(surrogate, at, F.lit(1))
        return F.when(kind.isin(*_DIGITS_ONLY) & ~c.rlike(r"\d"), c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    spelled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention) + longer), character), "")
    name = F.when(mention.rlike(r"\p{Ll}"), F.initcap(surrogate)).otherwise(F.upper(surrogate))
    return F.when(kind.isin(*_NAMES, SURNAME), name).otherwise(spelled)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for distinct ``kind, entity`` rows; surrogates are distinct and no real entity."""
    open_ = write_once(entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0)), "entities")
    real, done = open_.select("kind", F.col("entity").alias("surrogate")), None
    while True:
        drawn = open_.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("entity"), F.col("attempt")))
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        clash = drawn.join(taken.withColumn("taken", F.lit(True)).distinct(), ["kind", "surrogate"], "left")
        first = Window.partitionBy("kind", "surrogate").orderBy("entity")
        clash = write_once(clash.withColumn("wins", F.col("taken").isNull() & (F.row_number().over(first) == 1)), "drawn")
        won = clash.where("wins").select("kind", "entity", "surrogate")
        done = won if done is None else done.union(won)
        open_ = clash.where("NOT wins").select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return done


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``, the number of replaced mentions.

    The same ``key`` over the same documents gives the same surrogates.  Texts
    without personal data, empty and NULL ones stay as they are.  Other
    columns pass through; an ``n_replaced`` column of the input is replaced.
    """
    docs = docs.drop("n_replaced")
    text = F.col("text")
    clash = {c: unused(docs, c) for c in docs.columns if c.lower() in ("_key", "_new")}
    if clash:
        # Own columns of these names step aside while the join needs them.
        moved = replace_personal_data(docs.withColumnsRenamed({c: f"{new}kept" for c, new in clash.items()}), key)
        return moved.withColumnsRenamed({f"{new}kept": c for c, new in clash.items()})
    keyed = docs.where(may_hold_entities(text)).withColumn("_key", F.xxhash64(text))
    # The outer form keeps the planner from extracting all mentions once more in a filter.
    mentions = F.posexplode_outer(F.regexp_extract_all(text, F.lit(f"({_ANY})"), 1)).alias("at", "mention")
    found = keyed.select("_key", mentions).where("mention IS NOT NULL")
    found = found.distinct().withColumn("kind", _kind(F.col("mention")))
    title = F.when(F.col("kind").isin(*_NAMES), F.regexp_extract("mention", r"\A\S+ ", 0)).otherwise("")
    parts = found.select("_key", "at", title.alias("title"), F.posexplode(_parts(F.col("kind"), F.col("mention"))).alias("part_no", "part"))
    found = write_once(parts.select("_key", "at", "title", "part_no", "part.*").withColumn("entity", _canonical(F.col("kind"), F.col("text"))), "mentions")
    rendered = found.join(assign_surrogates(found, key), ["kind", "entity"]).select(
        "_key", "at", "title", F.struct("part_no", _rendered(F.col("kind"), F.col("text"), F.col("surrogate")).alias("new")).alias("part")
    )
    # A mention has at most two parts.
    rendered = rendered.groupBy("_key", "at", "title").agg(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["new"]).alias("new"))
    rendered = rendered.select("_key", F.struct("at", F.concat("title", F.array_join("new", " ")).alias("new")).alias("change"))
    changes = rendered.groupBy("_key").agg(F.transform(F.array_sort(F.collect_list("change")), lambda c: c["new"]).alias("_new"))
    changes = write_once(changes, "changes")
    # The text between the mentions, each piece followed by the surrogate of the next mention.
    pieces = F.zip_with(F.split(text, _ANY, -1), F.col("_new"), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    replaced = F.when(F.col("_new").isNull(), text).otherwise(F.array_join(pieces, ""))
    changed = keyed.join(changes, "_key", "left").select(
        *[replaced.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("_new").isNull(), 0).otherwise(F.size("_new")).alias("n_replaced"),
    )
    # All other texts stay where they are and never meet the join.
    return changed.union(docs.where(~may_hold_entities(text)).withColumn("n_replaced", F.lit(0)))


def without_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates, under a key drawn for this run."""
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), uuid.uuid4().hex)
