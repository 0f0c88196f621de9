"""Replace personal data by made-up values of the same kind.

Names after a title, e-mail addresses, phone numbers, card numbers and IPv4 addresses
are found by one pattern. Each distinct entity of the corpus gets one surrogate, derived
from a secret key: the same entity always gets the same one, in whatever spelling it
appears, and different entities never share one. Surrogates keep the kind and format of
what they replace: the layout of a number, a card's check digit, and for names the title,
its gender and the script.

Everything is a DataFrame expression; texts without personal data are never moved.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.session import checkpoint_root
from auditlake.sources.tables import read_table

# Titles by gender; the name that follows is personal data.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
NEUTRAL_TITLES = ("Dr", "Prof")
# Given names by script and gender; neutral titles draw from names of either gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adrian", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar"),
    ("latin", "female"): ("Alma", "Clara", "Elena", "Flora", "Irene", "Julia", "Marta", "Nora"),
    ("latin", "neutral"): ("Alex", "Andrea", "Charlie", "Dominique", "Kim", "Noa", "Robin", "Sam"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Олег", "Павел"),
    ("cyrillic", "female"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Тамара"),
    ("cyrillic", "neutral"): ("Валя", "Женя", "Саша", "Слава", "Шура", "Паша", "Миша", "Тоня"),
}
# Syllables that surnames are made of, one per hexadecimal digit.
SYLLABLES = {
    "latin": ("ba", "ben", "da", "dor", "fel", "ga", "hal", "ka", "lin", "mar", "no", "ral", "san", "ti", "vel", "wen"),
    "cyrillic": ("ба", "бен", "да", "дор", "фел", "га", "хал", "ка", "лин", "мар", "но", "рал", "сан", "ти", "вел", "зен"),
}
_TITLE = "|".join((*MALE_TITLES, *FEMALE_TITLES, *NEUTRAL_TITLES))
# Phone numbers by layout. Without a country code, digits in one piece are no phone number:
# nothing tells them from an order or a serial number.
PHONES = (
    # +1 (555) 123-4567
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    # +49 30 1234567, +44 (0)20 7946 0958, and with one digit after the country code +33 1 23 45 67 89
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\d(?:[ .-]?\d{2,4}){2,4})",
    # (555) 123-4567, 555-123-4567, 555.123.4567
    r"\(\d{3}\) ?\d{3}-\d{4}", r"\d{3}-\d{3}-\d{4}", r"(?<!\d\.)\d{3}\.\d{3}\.\d{4}(?!\.\d)",
    # 06 12 34 56 78, 01.23.45.67.89
    r"(?<!\d[.,:/-])0[1-9](?:[ .-]\d{2}){4}(?![.-]?\d)",
    # 030 1234567, 0171/1234567, (089) 123 456, 020 7946 0958
    r"(?<!\d[.,:/-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{5,8}|\d{3,4} \d{3,4}|\d{2,3}(?: \d{2}){2,3})",
)
# Numbers begin with a digit, plus or bracket; the rest begins where no word or address goes on.
NUMBERS = {
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d+])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    "phone": rf"(?<![\d+])(?:{'|'.join(PHONES)})(?!\d)",
}
NAMES = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "person": rf"(?=[MHFSDPГ])(?:{_TITLE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = (rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{'|'.join(NAMES.values())})"
       rf"|(?=[0-9+(])(?:{'|'.join(NUMBERS.values())})")
# Every entity has a digit, an @ or a title; texts without any are told apart faster.
SIGN = rf"[0-9@]|(?=[MHFSDPГ])(?:{_TITLE})\.? \p{{Lu}}"
MOST_ROUNDS = 20
# Country codes by length: 1 and 7, those of two digits, and three digits for all others.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(r"^\p{L}"), "person")
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}\z"), "ip")
            .when(value.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\z"), "card").otherwise("phone"))


def _canonical(kind: Column, value: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (F.when(kind == "email", F.lower(value))
            .when(kind == "person", F.lower(F.regexp_replace(value, rf"^(?:{_TITLE})\.? ", "")))
            .when(kind == "ip", value).otherwise(F.regexp_replace(value, r"(?!^\+)\D", "")))


def _digit(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 255 from two hexadecimal digits of a digest."""
    return F.conv(F.substring(digest, F.lit(1) + 2 * at if isinstance(at, Column) else F.lit(1 + 2 * at), F.lit(2)), 16, 10).cast("int")


def _pick(values: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (number % len(values) + 1).cast("int"))


def _card(core: Column) -> Column:
    """The digits with their last one set so that the card number checks (Luhn)."""
    doubled = F.aggregate(F.sequence(F.lit(1), F.length(core) - 1), F.lit(0), lambda total, i: total + F.when(
        (F.length(core) - i) % 2 == 1,
        F.element_at(F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                     F.substring(core, i, F.lit(1)).cast("int") + 1)).otherwise(F.substring(core, i, F.lit(1)).cast("int")))
    return F.concat(F.substring(core, F.lit(1), F.length(core) - 1), ((10 - doubled % 10) % 10).cast("string"))


def _surname(digest: Column, script: str) -> Column:
    return F.initcap(F.concat(*[_pick(SYLLABLES[script], _digit(digest, k)) for k in (2, 3, 4)]))


def _surrogate(kind: Column, canonical: Column, group: Column, digest: Column, attempt: Column) -> Column:
    """The surrogate of a canonical entity; numbers are bare digits that take each spelling's layout."""
    # A number keeps its country code, or else its first digit.
    kept = F.greatest(F.length(F.regexp_extract(canonical, COUNTRY_CODE, 0)), F.lit(1))
    digits = F.array_join(F.transform(F.sequence(F.lit(1), F.length(canonical)), lambda i: F.when(
        i <= kept, F.substring(canonical, i, F.lit(1))).otherwise((_digit(digest, i) % 10).cast("string"))), "")
    local = F.substring_index(canonical, "@", 1)
    letters = F.array_join(F.transform(F.split(local, ""), lambda c, i: F.when(
        c.rlike(r"\d"), (_digit(digest, i % 28) % 10).cast("string")).when(
        c.rlike(r"\p{L}"), F.chr((_digit(digest, i % 28) % 26 + 97).cast("long"))).otherwise(c)), "")
    # Short names run out; further attempts add to them.
    email = F.concat(letters, F.when(attempt > 0, F.substring(digest, 57, 8)).otherwise(""), F.lit("@mail.example.org"))
    name = F.lit(None).cast("string")
    for (script, gender), given in GIVEN_NAMES.items():
        longer = F.when(attempt > 0, F.concat(F.lit("-"), _surname(F.reverse(digest), script))).otherwise("")
        surname = F.concat(_surname(digest, script), longer)
        full = F.when(canonical.contains(" "), F.concat(_pick(given, _digit(digest, 1)), F.lit(" "), surname)).otherwise(surname)
        name = F.when(group == f"{script} {gender}", full).otherwise(name)
    octets = F.concat_ws(".", (_digit(digest, 0) % 223 + 1).cast("string"), *[_digit(digest, k).cast("string") for k in (1, 2, 3)])
    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "card", _card(digits))
            .when(kind == "person", name).otherwise(digits))


def _group(value: Column) -> Column:
    """Script and gender of a titled name."""
    title = F.regexp_extract(value, rf"^({_TITLE})\.? ", 1)
    gender = F.when(title.isin(*MALE_TITLES), "male").when(title.isin(*FEMALE_TITLES), "female").otherwise("neutral")
    return F.concat(F.when(value.rlike(r"\p{IsCyrillic}+\z"), "cyrillic").otherwise("latin"), F.lit(" "), gender)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, canonical, surrogate) for distinct (kind, canonical, names), all surrogates different.

    Entities whose surrogate is taken, or is itself an entity of the corpus, draw again.
    """
    checkpoint_root(entities.sparkSession)
    drawn = entities.withColumn("attempt", F.lit(0))
    known = entities.select("kind", F.col("canonical").alias("taken"))
    for _ in range(MOST_ROUNDS):
        digest = F.sha2(F.concat_ws("\u0001", F.lit(secret), "kind", "canonical", F.col("attempt").cast("string")), 256)
        named = (drawn.withColumn("digest", digest)
                 .withColumn("surrogate", _surrogate(F.col("kind"), F.col("canonical"), F.col("names"),
                                                     F.col("digest"), F.col("attempt"))).checkpoint())
        owners = (named.groupBy("kind", F.lower("surrogate").alias("taken"))
                  .agg(F.min("canonical").alias("owner"), F.count("*").alias("n")).where("n > 1"))
        clash = owners.select("kind", "taken", "owner").union(
            named.select("kind", F.lower("surrogate").alias("taken")).distinct()
            .join(known, ["kind", "taken"], "left_semi").select("kind", "taken", F.lit(None).cast("string")))
        lost = (named.withColumn("taken", F.lower("surrogate"))
                .join(clash.groupBy("kind", "taken").agg(
                    F.when(F.count("*") == F.count("owner"), F.min("owner")).alias("owner")), ["kind", "taken"])
                .where(~F.col("canonical").eqNullSafe(F.col("owner"))).select("kind", "canonical").withColumn("lost", F.lit(1)))
        drawn = (named.join(lost, ["kind", "canonical"], "left")
                 .select("kind", "canonical", "names", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt"), "lost", "surrogate"))
        if drawn.where("lost = 1").isEmpty():
            return named.select("kind", "canonical", "surrogate")
        drawn = drawn.select("kind", "canonical", "names", "attempt").checkpoint()
    raise ValueError(f"no distinct surrogates after {MOST_ROUNDS} rounds: too many entities of one kind")


def _laid_out(value: Column, surrogate: Column) -> Column:
    """The surrogate in this spelling's layout: its digits in place of the value's, or after its title."""
    kind, digits = _kind(value), F.replace(surrogate, F.lit("+"), F.lit(""))
    numbers = F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda acc, c: F.when(c.rlike(r"\d"), F.struct(
            F.concat(acc["text"], F.substring(digits, acc["at"], F.lit(1))).alias("text"), (acc["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(acc["text"], c).alias("text"), acc["at"].alias("at"))), lambda acc: acc["text"])
    return (F.when(kind.isin("card", "phone"), numbers)
            .when(kind == "person", F.concat(F.regexp_extract(value, rf"^(?:{_TITLE})\.? ", 0), surrogate))
            .otherwise(surrogate))


def _without_title(value: Column) -> Column:
    return F.regexp_replace(value, rf"^(?:{_TITLE})\.? ", "")


def _mentions(names: Column, piece: Column) -> Column:
    """A piece of text with later mentions of known names replaced, whole names before surnames."""
    def whole_word(text: Column, old: Column, new: Column) -> Column:
        return F.regexp_replace(text, F.concat(F.lit(r"(?<![\p{L}\p{N}'-])"), old, F.lit(r"(?![\p{L}\p{N}-])")), new)

    full = F.aggregate(names, piece, lambda text, n: whole_word(text, n["old"], n["new"]))
    return F.aggregate(names, full, lambda text, n: whole_word(
        text, F.substring_index(n["old"], " ", -1), F.substring_index(n["new"], " ", -1)))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its personal data replaced, and ``n_entities``, the number of replacements.

    ``secret`` decides the surrogates; the same secret gives the same ones for the same
    corpus. A name is known by its title; other mentions of it in the same row, or of its
    surname alone, are replaced as well. All columns are kept, one named ``n_entities`` is replaced. Null texts stay
    null with 0 entities. Rows may repeat: equal texts under equal keys change alike.
    """
    own = [c for c in docs.columns if c != "n_entities"]
    docs = docs.select(*own)
    has_any = F.coalesce(docs[text].rlike(SIGN) & docs[text].rlike(ANY), F.lit(False))
    found = (docs.where(has_any)
             .select(docs[key].alias("_key"), F.xxhash64(docs[text]).alias("_text"),
                     F.posexplode(F.regexp_extract_all(docs[text], F.lit(ANY), F.lit(0))).alias("_at", "_value"))
             .distinct().withColumn("kind", _kind(F.col("_value")))
             .withColumn("canonical", _canonical(F.col("kind"), F.col("_value"))).checkpoint())
    entities = found.groupBy("kind", "canonical").agg(
        F.min(F.when(F.col("kind") == "person", _group(F.col("_value"))).otherwise("")).alias("names"))
    replaced = (found.join(assign_surrogates(entities, secret), ["kind", "canonical"])
                .groupBy("_key", "_text").agg(
                    F.array_sort(F.collect_list(F.struct("_at", _laid_out(F.col("_value"), F.col("surrogate")).alias("new")))).alias("_new"),
                    F.sort_array(F.collect_set(F.when(F.col("kind") == "person", F.struct(
                        F.length("_value").alias("size"), _without_title(F.col("_value")).alias("old"),
                        F.col("surrogate").alias("new")))), asc=False).alias("_names")))
    # The pattern's matches and the pieces between them alternate; matches are exchanged.
    changed = docs.where(has_any).join(
        replaced, docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(docs[text]) == F.col("_text")))
    pieces = F.zip_with(F.split(docs[text], ANY), "_new", lambda piece, new: F.concat(
        _mentions(F.col("_names"), piece), F.coalesce(new["new"], F.lit(""))))
    return (changed.select(*[F.array_join(pieces, "").alias(c) if c == text else docs[c] for c in own],
                           F.size("_new").cast("long").alias("n_entities"))
            .union(docs.where(~has_any).withColumn("n_entities", F.lit(0).cast("long"))))


def surrogate_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates.

    Without ``spark.auditlake.surrogateSecret`` each run draws a secret of its own, so nobody can
    test guesses, and surrogates differ from run to run.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    secret = spark.conf.get("spark.auditlake.surrogateSecret", None) or token_hex(32)
    return replace_personal_data(docs, secret)
