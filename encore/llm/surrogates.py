"""Replacing personal data by made-up data of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and titled names
each get a surrogate derived from a secret key, so the same person or number is
replaced alike in every document and in every way of writing it. A surrogate
keeps the form of what it replaces: punctuation, length and country code of a
number, title, gender and script of a name. A check over all entities of the
corpus finds surrogates that two of them would share, or that are somebody's real
data, and draws those anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.workspace import materialize

_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
_MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
#: What may stand between two digits of a phone number, and where a number without a plus sign may start.
_GAP = r"[ \u00A0.()/-]{0,3}"
_START = r"(?<![\p{L}\p{N}.,+/-])"
_DATE = r"(?:\d{4}[./-]\d{1,2}[./-]\d{1,2}|\d{1,2}[./-]\d{1,2}[./-]\d{4})(?!\d)"
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A name with hyphens or apostrophes, one or an initial before the surname, and what a surname may begin with.
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:['’-]\p{L}+)*+"
_GIVEN = rf"(?:\p{{Lu}}\.|{_NAME}) "
_PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|du|la|le|ter|ten|zu|bin|ibn|al) "
PATTERN = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    r"(?<![\d.])" + _ADDRESS,
    # With a country code: ten more digits after a 1, 8 to 15 in all elsewhere; an address or a card may follow.
    rf"(?:\+|{_START}00)(?:1(?:{_GAP}\d){{10}}|(?!1)\d(?:{_GAP}(?!(?<!\d){_ADDRESS})\d){{7,14}})(?!\d)",
    r"(?<!\d)\d{4}(?:(?:[ .-]?\d{4}){2}[ .-]?\d{1,7}|[ .-]?\d{6}[ .-]?\d{4,5})(?!\d)",
    # Without one: 9 to 12 digits in groups of two or more, or ten and more at once as they are dialled.
    rf"{_START}(?!{_DATE})(?=\(?\d(?:{_GAP}\d){{8,11}}(?!{_GAP}\d))\(?\d{{2,5}}(?:[ \u00A0.()/-]{{1,3}}\d{{2,}}){{1,5}}(?![\p{{L}}\d:])",
    rf"{_START}(?:0[1-9]\d{{8,9}}|[2-9]\d\d[2-9]\d{{6}})(?![\p{{L}}\d])",
    # German writes every noun with a capital, so after its titles a third such word is no name.
    rf"(?<!\p{{L}})(?:(?:Frau|Herr) (?:{_GIVEN})?|(?:{'|'.join(_FEMALE + _MALE)})\.? (?:{_GIVEN}){{0,2}})(?:{_PARTICLE}){{0,2}}{_NAME}",
))

#: Script -> (women's names, men's names, syllables of surnames).
_NAMES = {
    "latin": (("Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Marta", "Sofia"),
              ("Adam", "Daniel", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Simon"),
              ("ba", "den", "fer", "go", "hal", "ker", "lin", "mar", "nor", "pel", "ros", "sten", "tor", "vin", "wel", "zan")),
    "cyrillic": (("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"),
                 ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Олег", "Павел"),
                 ("ба", "вер", "гор", "дан", "зор", "кал", "лен", "мир", "нов", "пет", "рос", "сав", "тор", "фед", "хар", "чер")),
    "greek": (("Άννα", "Ελένη", "Ζωή", "Ιωάννα", "Κατερίνα", "Μαρία", "Νίκη", "Σοφία"),
              ("Άρης", "Γιάννης", "Δημήτρης", "Κώστας", "Λευτέρης", "Μάριος", "Νίκος", "Πέτρος"),
              ("βα", "γερ", "δι", "θεο", "κα", "λα", "μα", "νι", "πα", "ρο", "σα", "τα", "φι", "χα", "ψα", "ζα")),
}


def kind_of(entity: Column) -> Column:
    return (F.when(F.contains(entity, F.lit("@")), "email").when(entity.rlike(r"^(?:\+|\(|00)"), "phone")
            .when(entity.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "address").when(entity.rlike(r"^(?:\d\D*){13}"), "card")
            .when(entity.rlike(r"^\d"), "phone").otherwise("name"))


def identity(entity: Column) -> Column:
    """What two ways of writing the same entity have in common: a number's digits, a name's surname."""
    kind = kind_of(entity)
    return F.concat_ws(":", kind, F.when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, r"^00", "+"), r"\(0\)|[^\d+]", ""))
                       .when(kind == "card", F.regexp_replace(entity, r"\D", ""))
                       .when(kind == "name", F.substring_index(entity, " ", -1)).otherwise(F.lower(entity)))


def _script(entity: Column) -> Column:
    surname = F.substring_index(entity, " ", -1)
    return F.when(surname.rlike(r"\p{IsCyrillic}"), "cyrillic").when(surname.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _female(entity: Column) -> Column:
    return F.regexp_replace(F.substring_index(entity, " ", 1), r"\.", "").isin(*_FEMALE)


def given_identity(entity: Column) -> Column:
    """What stands between a person's title and surname, with its gender and script; null if nothing does.

    Given names and surnames each get surrogates of their own, so two full names never share one.
    """
    words = F.split(entity, " ")
    return F.when((kind_of(entity) == "name") & (F.size(words) > 2),
                  F.concat_ws(":", F.lit("given"), _script(entity), _female(entity).cast("string"),
                              F.array_join(F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0))), " ")))


def identities(entity: Column) -> Column:
    return F.array_compact(F.array(identity(entity), given_identity(entity)))


def _number(code: Column, at: Column | int, below: int) -> Column:
    """A number from four hex digits of the code."""
    return F.conv(F.substring(code, F.lit(1) + F.lit(4) * at if isinstance(at, Column) else F.lit(1 + 4 * at), F.lit(4)), 16, 10).cast("int") % below


def _reshaped(text: Column, code: Column) -> Column:
    """The text with every digit and letter replaced by one of its sort, the n-th always from the same part of the code."""
    def draw(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", "")) % 32
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), _number(code, at, 26) + 1, F.lit(1))
        return (F.when(c.rlike(r"\p{N}"), _number(code, at, 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(letter))
                .when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), draw), "")


def surrogate(entity: Column, key: str, attempt: Column, given_attempt: Column | None = None) -> Column:
    """The replacement of one entity; other attempts give other replacements, or other given names."""
    given_attempt = F.lit(0) if given_attempt is None else given_attempt
    kind = kind_of(entity)
    code = F.sha2(F.concat_ws(":", F.lit(key), attempt, identity(entity)), 512)
    words = F.split(entity, " ")
    title, script, female = words[0], _script(entity), _female(entity)
    given_code = F.sha2(F.concat_ws(":", F.lit(key), given_attempt, given_identity(entity)), 512)

    def by_script(make: object) -> Column:
        return reduce(lambda rest, s: F.when(script == s, make(*_NAMES[s])).otherwise(rest), ("cyrillic", "greek"), make(*_NAMES["latin"]))

    def pick(options: tuple[str, ...], from_code: Column, at: int) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), _number(from_code, at, len(options)) + 1)

    def syllables(from_code: Column, count: Column) -> Column:
        """So many syllables of the script; each attempt takes one more, so free names never run out."""
        parts = by_script(lambda _, __, parts: F.array(*map(F.lit, parts)))
        return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(parts, _number(from_code, (i - 1) % 32, 16) + 1)), "")

    given = by_script(lambda women, men, _: F.when(female, pick(women, given_code, 0)).otherwise(pick(men, given_code, 0)))
    given = F.concat(given, syllables(F.reverse(given_code), given_attempt + 2))
    family = F.initcap(syllables(code, attempt + 4))
    name = F.when(F.size(words) > 2, F.concat_ws(" ", title, given, family)).otherwise(F.concat_ws(" ", title, family))
    domain = F.lower(F.substring_index(entity, "@", -1))
    host = F.translate(F.substring(F.sha2(F.concat_ws(":", F.lit(key), domain), 256), 1, 10), "0123456789", "ghijklmnop")
    country = F.regexp_extract(entity, rf"^(?:(?:\+|00){_COUNTRY}(?:[ .-]?\(0\))?|\(?0)", 0)
    # Short mailboxes of one domain can outnumber the names of their length, so later attempts add letters.
    longer = F.translate(F.substring(code, F.lit(1), F.greatest(attempt - 2, F.lit(0))), "0123456789", "ghijklmnop")
    return (F.when(kind == "email", F.concat(_reshaped(F.substring_index(entity, "@", 1), code), longer, F.lit("@"), host, F.lit(".example.com")))
            .when(kind == "address", F.concat_ws(".", *[_number(code, i, 256) for i in range(4)]))
            .when(kind == "phone", F.concat(country, _reshaped(F.substring(entity, F.length(country) + 1, F.length(entity)), code)))
            .when(kind == "card", _reshaped(entity, code)).otherwise(name))


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """(identity, attempt) of the entities whose first surrogates collide.

    `entities` holds an `entity` per row. Two identities never end up with the same
    surrogate, and no surrogate is another entity of the corpus; only a given name may be.
    """
    given = F.startswith("identity", F.lit("given:"))
    known = materialize(entities.select("entity", F.explode(identities(F.col("entity"))).alias("identity")).groupBy("identity").agg(F.min("entity").alias("entity"))
                        .withColumn("attempt", F.lit(0)), "entities")
    while True:
        new = surrogate(F.col("entity"), key, F.when(given, 0).otherwise(F.col("attempt")), F.when(given, F.col("attempt")).otherwise(0))
        drawn = (known.withColumn("new", new)
                 .withColumn("drawn", F.when(given, given_identity(F.col("new"))).otherwise(identity(F.col("new")))).drop("new"))
        again = F.row_number().over(Window.partitionBy("drawn").orderBy("attempt", "identity")) > 1
        real = known.where(~given).select(F.col("identity").alias("drawn"), F.lit(True).alias("real"))
        checked = materialize(drawn.withColumn("again", again).join(real, "drawn", "left")
                              .withColumn("collides", F.col("again") | F.coalesce("real", F.lit(False))), "surrogates")
        if checked.where("collides").isEmpty():
            return checked.where("attempt > 0").select("identity", "attempt")
        known = checked.select("identity", "entity", (F.col("attempt") + F.col("collides").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """`docs` with every entity in the text replaced, and `n_replaced`.

    Null stays null, and a text without entities stays as it is. Rows that repeat
    an id are replaced alike; a column named n_replaced is replaced.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = F.regexp_extract_all(F.col(text), F.lit(PATTERN), F.lit(0))
    marked = docs.select(*columns, found.alias("_found"))
    entities = materialize(docs.select(row_id, F.explode(found).alias("entity")), "found_entities")
    retries = materialize(redrawn(entities.select("entity").distinct(), key), "redrawn")
    if retries.isEmpty():
        marked = marked.withColumn("_redrawn", F.lit(None).cast("map<string,int>"))
    else:
        again = (entities.withColumn("identity", F.explode(identities(F.col("entity")))).join(retries, "identity")
                 .select(row_id, "identity", "attempt").distinct()
                 .groupBy(row_id).agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_redrawn")))
        marked = marked.join(materialize(again, "redrawn_by_row"), row_id, "left")
    new = F.transform("_found", lambda e: surrogate(e, key, *[F.coalesce(F.element_at("_redrawn", own), F.lit(0))
                                                                 for own in (identity(e), given_identity(e))]))
    parts = F.split(text, PATTERN, -1)
    whole = F.when(F.size("_found") > 0, F.array_join(F.flatten(F.zip_with(
        parts, new, lambda part, entity: F.array(part, F.coalesce(entity, F.lit(""))))), "")).otherwise(F.col(text))
    return marked.select(*[whole.alias(c) if c == text else c for c in columns],
                         F.greatest(F.size("_found"), F.lit(0)).alias("n_replaced"))
