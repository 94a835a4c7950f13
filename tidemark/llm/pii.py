"""Replace personal data by surrogates of the same kind.

A person keeps one surrogate through the whole corpus, and two persons never
share one, so texts stay coherent.  Surrogates depend on a secret key: without
it, nobody can tell which original belongs to a surrogate.  They keep the kind
and form of the original: digits and separators of a number, the validity of a
card number, the gender and script of a name.

Every distinct original is looked at once.  A proposed surrogate is refused if
another original proposes or has it, or if it is itself found in the corpus;
the original then gets another proposal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, materialize

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Titles by the gender that they show.
_TITLES = {
    "male": ["Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "господин", "г-н"],
    "female": ["Mrs", "Ms", "Miss", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "госпожа", "г-жа"],
    "": ["Dr", "Doctor", "Prof", "Professor", "Rev", "Reverend", "Judge", "Senator", "Captain", "доктор", "профессор"],
}
_TITLES = {gender: [*ts, *(t.capitalize() for t in ts if t.islower())] for gender, ts in _TITLES.items()}
#: Common given names, which show a person without a title.  Names that are also common words or places are left out.
_KNOWN = {
    "male": """Adam Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dennis Donald
        Edward Eric Francisco François George Gregory Hans Heinrich Henry Jacob James Jason Javier Jean Jeffrey Jerry John
        Jonathan Jorge José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Larry Luis Manuel Martin Matthew Michael Michel
        Miguel Nicholas Patrick Paul Pedro Peter Philippe Pierre Raymond Richard Robert Ronald Ryan Samuel Scott Stefan
        Stephen Steven Thomas Timothy Walter William Wolfgang
        Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Пётр Сергей
        Юрий""".split(),
    "female": """Amanda Amy Andrea Angela Anna Anne Barbara Brigitte Carmen Carol Catherine Christine Claudia Cynthia Deborah
        Donna Dorothy Elena Elizabeth Emily Emma Françoise Gabriele Helen Isabel Isabelle Jennifer Jessica Julia Karen Katharina
        Kathleen Kimberly Laura Linda Lisa Lucía Margaret María Maria Marie Mary Melissa Michelle Monika Nancy Nathalie Nicole
        Pamela Patricia Petra Rachel Rebecca Sabine Samantha Sandra Sarah Sharon Sophie Stephanie Susan Susanne Sylvie Ursula
        Александра Анастасия Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана Татьяна Юлия""".split(),
}


def _any_of(words) -> str:
    """A pattern that matches any of the words and looks at each letter once."""
    words = set(words)
    heads = sorted({w[0] for w in words if w})
    tails = "|".join(h + _any_of(w[1:] for w in words if w[:1] == h) for h in heads)
    return (f"(?:{tails})" + "?" * ("" in words)) if heads else ""


_TITLE = _any_of(t for ts in _TITLES.values() for t in ts) + r"\.?"
_FIRST = _any_of(n for ns in _KNOWN.values() for n in ns)
#: Where a title or given name can begin.  Two ranges are quicker to test than the letters themselves.
_START = r"(?=[A-ZА-я])(?<![\p{L}-])"
#: A name ends before a possessive s.
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}(?:\p{L}|-(?=\p{L})|['’](?=\p{L})(?!s(?!\p{L})))*+"

#: Pattern of each kind of personal data, tried in this order.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*(?<!\.)\.[A-Za-z]{2,}",
    "address": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "insurance": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?:(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?)?(?<![0-9A-Za-z])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}"
             r"(?![0-9A-Za-z])|(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9A-Za-z])",
    "person": rf"{_START}(?:{_TITLE} (?:{_NAME} )?|{_FIRST} ){_NAME}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What every match of :data:`ANY` holds: a digit, an at sign, a title or a given name.  Most texts have none, and this is quick to see.
HINT = rf"[0-9@]|{_START}(?:{_TITLE}|{_FIRST}) "

#: Endings of given names by gender and script, and the parts that names are built from.
GIVEN = {("male", "latin"): "o", ("female", "latin"): "a", ("any", "latin"): "i",
         ("male", "cyrillic"): "мир", ("female", "cyrillic"): "мира", ("any", "cyrillic"): "ко"}
PARTS = {
    "latin": ["bal", "cor", "dan", "fer", "gar", "hol", "kel", "lan", "mar", "nor", "pel", "ras", "sol", "tor", "ven", "wal"],
    "cyrillic": ["бал", "вер", "гор", "дан", "зор", "кал", "лан", "мар", "нов", "пол", "рад", "сол", "тар", "фед", "хар", "яр"],
}
#: Proposals per original before it gets a plain label instead.
ATTEMPTS = 12


def kind_of(mention: Column) -> Column:
    """Kind of a match of :data:`ANY`."""
    out = F.lit("person")
    for kind, pattern in reversed(list(PATTERNS.items())[:-1]):
        out = F.when(mention.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def names_of(mention: Column) -> Column:
    """The given name, if there is one, and the family name of a person's mention."""
    return F.split(F.regexp_replace(mention, f"^{_TITLE} ", ""), " ")


def named_again(text: Column) -> Column:
    """:data:`ANY`, and the full and family names of the persons that a text names with a title or known given name."""
    names = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0)), names_of)
    full = F.transform(F.filter(names, lambda n: F.size(n) > 1), lambda n: F.array_join(n, " "))
    family = F.transform(names, lambda n: F.element_at(n, -1))
    again = F.array_join(F.array_distinct(F.concat(full, family)), "|")
    return F.when(again == "", ANY).otherwise(F.concat(F.lit(ANY + r"|(?<!\p{L})(?=\p{Lu})(?:"), again, F.lit(r")(?!\p{L})")))


def with_persons(mentions: DataFrame) -> DataFrame:
    """Add ``original`` and ``given``: what the mentions of one original, and of one given name, have in common.

    A person is known by family name, gender and script.  Where neither title
    nor given name shows the gender, it is that of the same full name in the
    text, else of the last person before with that family name, else of the next.
    """
    person, names = F.col("kind") == "person", names_of(F.col("mention"))
    family, first = F.lower(F.element_at(names, -1)), F.when(F.size(names) > 1, F.lower(names[0]))
    titled = F.lit(None).cast("string")
    for gender in ("male", "female"):
        titled = F.when(F.col("mention").rlike(f"^{_any_of(_TITLES[gender])}\\.? "), gender).otherwise(titled)
    known = F.lit(None).cast("string")
    for gender, given in _KNOWN.items():
        known = F.when(first.isin([g.lower() for g in given]), gender).otherwise(known)
    persons = mentions.where(person).select("*", family.alias("_family"), first.alias("_first"), titled.alias("_titled"), known.alias("_known"))
    same = Window.partitionBy("_text", "_family", "_first")
    order = Window.partitionBy("_text", "_family").orderBy("at")
    before, after = (order.rowsBetween(*r) for r in ((Window.unboundedPreceding, 0), (0, Window.unboundedFollowing)))
    shown = F.coalesce("_titled", F.when(F.col("_first").isNotNull(), F.min("_titled").over(same)), "_known")
    persons = persons.withColumn("_shown", shown).withColumn("_gender", F.coalesce(
        "_shown", F.last("_shown", ignorenulls=True).over(before), F.first("_shown", ignorenulls=True).over(after), F.lit("any")))
    script = F.when(F.col("_family").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    persons = persons.select(*mentions.columns, F.concat_ws(" ", "_gender", script, "_family").alias("original"),
                             F.when(F.col("_first").isNotNull(), F.concat_ws(" ", "_gender", script, "_first")).alias("given"))
    others = mentions.where(~person)
    return persons.unionByName(others.withColumn("original", identity(F.col("kind"), F.col("mention")))
                               .withColumn("given", F.lit(None).cast("string")))


def identity(kind: Column, mention: Column) -> Column:
    """What the mentions of one original other than a person have in common: its digits and letters."""
    return (F.when(kind == "email", F.lower(mention))
            .when(kind == "address", mention)
            .when(kind == "phone", F.regexp_replace(mention, "[^+0-9]", ""))
            .otherwise(F.regexp_replace(mention, "[^A-Z0-9]", "")))


def _draw(seed: Column, place, n: int) -> Column:
    """A number below ``n`` from place ``place`` of a row of hexadecimal digits."""
    return F.pmod(F.conv(F.substring(seed, place, 4), 16, 10).cast("int"), F.lit(n))


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number + 1)


def _built(script: Column, seed: Column, n: int) -> Column:
    """A name of ``n`` parts."""
    names = {s: F.concat(*(_pick(p, _draw(seed, 1 + 4 * i, len(p))) for i in range(n))) for s, p in PARTS.items()}
    return F.when(script == "cyrillic", names["cyrillic"]).otherwise(names["latin"])


def _like(text: Column, seed: Column) -> Column:
    """Other letters and digits in the same places."""
    letters = "abcdefghijklmnopqrstuvwxyz"

    def swap(char: Column, i: Column) -> Column:
        number = F.conv(F.substring(F.sha2(F.concat(seed, i.cast("string")), 256), 1, 6), 16, 10).cast("int")
        small = F.substring(F.lit(letters), F.pmod(number, F.lit(26)) + 1, 1)
        return (F.when(char.rlike("[0-9]"), F.pmod(number, F.lit(10)).cast("string"))
                .when(char.rlike("[a-z]"), small).when(char.rlike("[A-Z]"), F.upper(small)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def propose(kind: Column, original: Column, key: str, attempt: int) -> Column:
    """A surrogate's identity for an original's."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), F.lit(str(attempt)), kind, original), 512)
    digits = _like(original, seed)
    card = F.concat(F.substring(original, 1, 1), F.substring(digits, 2, 30))
    body = F.substring(card, F.lit(1), F.length(card) - 1)
    fitting = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                       lambda c: F.call_function("luhn_check", c))
    address = F.concat_ws(".", _draw(seed, 1, 223) + 1, _draw(seed, 5, 256), _draw(seed, 9, 256), _draw(seed, 13, 254) + 1)
    script, gender = F.split(original, " ")[1], F.split(original, " ")[0]
    longer = attempt // 4  # makes room where there are more originals than short names
    ending = F.when(script == "latin", "").when(gender == "female", "ова").otherwise("ов")
    person = F.concat_ws(" ", gender, script, F.concat(_built(script, seed, 4 + longer), ending))
    ending = F.lit("")
    for traits, end in GIVEN.items():
        ending = F.when((gender == traits[0]) & (script == traits[1]), end).otherwise(ending)
    given = F.concat_ws(" ", gender, script, F.concat(_built(script, seed, 3 + longer), ending))
    country = F.when(original.rlike(r"^\+[17]"), 2).when(original.startswith("+"), 3).otherwise(0)
    phone = F.concat(F.substring(original, F.lit(1), country), F.substring(digits, country + 1, F.lit(30)))
    return (F.when(kind == "email", F.concat(_like(F.substring_index(original, "@", 1), seed), F.lit("@"),
                                             F.substring(F.translate(seed, "0123456789", "ghijklmnop"), 1, 6),
                                             F.lit(".example.org")))
            .when(kind == "address", address)
            .when(kind == "account", F.concat(F.substring(original, 1, 2), F.substring(digits, 3, 40)))
            .when(kind == "insurance", F.concat(F.lit("9"), F.substring(digits, 2, 8)))
            .when(kind == "card", fitting[0])
            .when(kind == "person", person)
            .when(kind == "given", given)
            .otherwise(phone))


def surrogates(originals: DataFrame, key: str) -> DataFrame:
    """A surrogate of its own for each distinct ``kind`` and ``original``."""
    originals = materialize(originals.select("kind", "original").distinct())
    settled, open_ = None, originals
    for attempt in range(ATTEMPTS):
        proposed = open_.withColumn("surrogate", propose(F.col("kind"), F.col("original"), key, attempt))
        first = Window.partitionBy("kind", "surrogate").orderBy("original")
        taken = originals.select("kind", F.col("original").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        proposed = materialize(
            proposed.withColumn("_turn", F.row_number().over(first))
            .join(taken.distinct().withColumn("_taken", F.lit(True)), ["kind", "surrogate"], "left")
            .withColumn("free", (F.col("_turn") == 1) & F.col("_taken").isNull()))
        free = proposed.where("free").select("kind", "original", "surrogate")
        settled = free if settled is None else settled.union(free)
        open_ = proposed.where("not free").select("kind", "original")
        if open_.isEmpty():
            return settled
    label = F.concat(F.lit("["), F.col("kind"), F.lit(" "), F.sha2(F.concat_ws("\0", F.lit(key), "kind", "original"), 256), F.lit("]"))
    return settled.union(open_.withColumn("surrogate", label))


def _name(surrogate: Column) -> Column:
    """The name in a surrogate of a given or family name."""
    return F.when(surrogate.startswith("["), surrogate).otherwise(F.initcap(F.element_at(F.split(surrogate, " "), -1)))


def render(kind: Column, mention: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate, and that of the given name if there is one, in the form of the mention that they replace."""
    plain = F.split(F.translate(surrogate, "+", ""), "")

    def place(held: Column, char: Column) -> Column:
        uses = char.rlike("[A-Z0-9]")
        return F.struct(F.concat(held["text"], F.when(uses, F.coalesce(F.get(plain, held["n"]), F.lit(""))).otherwise(char)).alias("text"),
                        (held["n"] + uses.cast("int")).alias("n"))

    filled = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), place)["text"]
    person = F.concat(F.regexp_extract(mention, f"^{_TITLE} ", 0), F.concat_ws(" ", _name(given), _name(surrogate)))
    return (F.when(kind == "person", person).when(surrogate.startswith("["), surrogate).when(kind.isin("email", "address"), surrogate)
            .otherwise(filled))


def replace_personal_data(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for all personal data in ``text_col``, and the number of them, ``n_replaced``.

    A number in the form of a card number is one only if its check digit fits.
    A person is found by a title or a common given name, and then by full or
    family name in the rest of that text.  Texts without personal data, empty and null ones come back as they are.
    Repeated rows stay, and equal texts stay equal.  All other columns are
    kept; one that is called ``n_replaced`` is overwritten.
    """
    text = F.col(text_col)
    docs = docs.drop("n_replaced")
    marked = text.rlike(HINT) & text.rlike(ANY)
    clean = docs.where(~F.coalesce(marked, F.lit(False))).withColumn("n_replaced", F.lit(0))
    dirty = docs.where(marked)
    pattern = named_again(text)
    mentions = (dirty.select(F.sha2(text, 256).alias("_text"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("m"))
                .dropDuplicates(["_text"]).select("_text", F.posexplode("m").alias("at", "mention"))
                .withColumn("kind", kind_of(F.col("mention"))))
    mentions = materialize(with_persons(mentions))
    personal = (F.col("kind") != "card") | F.call_function("luhn_check", F.col("original"))
    new = F.when(F.col("surrogate").isNull(), F.col("mention")).otherwise(
        render(F.col("kind"), F.col("mention"), F.col("surrogate"), F.col("given_surrogate")))
    full = mentions.where("given is not null")
    originals = mentions.where(personal).select("kind", "original").union(full.select(F.lit("given"), "given"))
    found = materialize(surrogates(originals, key))
    given = found.where("kind = 'given'").select(F.col("original").alias("given"), F.col("surrogate").alias("given_surrogate"))
    named = full.join(given, "given").unionByName(
        mentions.where("given is null").withColumn("given_surrogate", F.lit(None).cast("string")))
    key_name, new_name, n_name = (free_name(docs, n) for n in ("_text", "_new", "_n"))
    replaced = (named.join(found, ["kind", "original"], "left").withColumn("new", new)
                .groupBy(F.col("_text").alias(key_name))
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]).alias(new_name),
                     F.count("surrogate").cast("int").alias(n_name)))
    parts = F.zip_with(F.split(text, pattern), new_name, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = (dirty.withColumn(key_name, F.sha2(text, 256)).join(replaced, key_name)
               .withColumn(text_col, F.array_join(parts, "")).withColumn("n_replaced", F.col(n_name)))
    return clean.unionByName(changed.select(*clean.columns))
