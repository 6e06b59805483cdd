"""Personal data replaced by surrogates of the same kind, in built-in functions only.

Mail addresses, network addresses, card and phone numbers, passwords, secret
keys and names are found by pattern.  Each distinct one gets a surrogate derived
from a secret key: a person keeps title, gender and script, a number its layout
and check digit, an address its shape.  The same entity has the same surrogate
in every document, however it is written, and no two entities share one.

A person is found by a title or a common given name.  Given name and surname get
surrogates of their own, and stand for each other's person wherever the document
has them again: in full, with a title or bare.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

#: Titles by gender, as written before a name.
TITLES = {
    "any": ("Dr", "Doctor", "Prof", "Professor", "Доктор"),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Sra", "Госпожа"),
}

#: Common given names by gender, which tell a name without a title.  Those that are ordinary words too are left out.
COMMON = {
    "male": (
        "Adam", "Alan", "Albert", "Alexander", "Andrew", "Anthony", "Antonio", "Brian", "Carlos", "Charles", "Christopher",
        "Daniel", "David", "Edward", "Eric", "François", "George", "Giovanni", "Hans", "Henry", "Jacques", "James", "Jan", "Jean",
        "John", "José", "Joseph", "Juan", "Jürgen", "Karl", "Kevin", "Klaus", "Luis", "Martin", "Michael", "Mohammed", "Paul", "Peter",
        "Philip", "Pierre", "Richard", "Robert", "Stephen", "Thomas", "William", "Wolfgang",
        "Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей",
    ),
    "female": (
        "Agnieszka", "Alice", "Amanda", "Ana", "Angela", "Anna", "Barbara", "Camille", "Carmen", "Caroline", "Catherine", "Charlotte",
        "Christine", "Claudia", "Deborah", "Elena", "Elizabeth", "Emily", "Emma", "Fatima", "Françoise", "Helen", "Ingrid", "Isabelle",
        "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Katarzyna", "Laura", "Linda", "Lisa", "Margaret", "Maria", "Marie", "Mary",
        "Monika", "Nicole", "Olga", "Patricia", "Sabine", "Sandra", "Sarah", "Sophie", "Susan", "Ursula",
        "Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна",
    ),
}

#: Given names to choose from, by gender and script.
GIVEN = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leo", "Marco", "Oscar", "Paul"),
    ("female", "latin"): ("Ada", "Bea", "Clara", "Diana", "Emma", "Flora", "Hanna", "Irene", "Lea", "Maria", "Olga", "Paula"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Марк", "Олег", "Павел"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}

#: Syllables that surnames are made of, by script.
SYLLABLES = {
    "latin": ("ba", "den", "fo", "gar", "hil", "ka", "lor", "men", "no", "pel", "ri", "san", "tor", "ul", "ven", "wi"),
    "cyrillic": ("ба", "вел", "гор", "ден", "ка", "лов", "мир", "но", "пет", "ри", "сан", "тор", "ун", "фед", "хар", "ша"),
}

_ANY_TITLE = "|".join(t for titles in TITLES.values() for t in titles)

_COMMON = "|".join(n for names in COMMON.values() for n in names)

#: A capitalised word, without what follows an apostrophe in small letters.  Groups that may repeat without end are
#: possessive here and below: others take stack for each repeat, so one text with a long list of names would fail a job.
WORD = r"\p{Lu}(?:\p{L}+|['’]\p{Lu}\p{L}+)(?:['’-]\p{Lu}\p{L}+)*+"

#: What stands before a password.
PASSWORD = r"""(?i:password|passwd|pwd)(?: = |=|:)["']?"""

#: Ways to write a phone number: with the area in brackets or three longer groups after a country code, any groups
#: after a country code, in North America, in pairs of digits, and with a leading zero.
PHONES = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|(?<=\+[0-9]{1,3}[ .-]?)[0-9]{2,4}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\p{L}\p{N}])",
    r"\+[1-9](?:[ .()-]{0,2}[0-9]){8,14}(?![\p{L}\p{N}])",
    r"(?<![0-9][.,-])(?:1[ .-])?[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])",
    r"(?<![0-9][.,-])0[1-9](?<gap>[ .-])[0-9]{2}(?:\k<gap>[0-9]{2}){3}(?!\k<gap>?[\p{L}\p{N}])",
    r"(?<![0-9][.,-])0[1-9][0-9]{0,3}[ -][0-9]{3,4}[ -]?[0-9]{3,4}(?![\p{L}\p{N}])",
)

#: What each kind looks like, in the order in which they are tried.
PATTERNS = {
    "password": rf"""(?<![\p{{L}}\p{{N}}]){PASSWORD}[^\s"']*[^\s"'.,;:!?)]""",
    "access key": r"(?<![\p{L}\p{N}])(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35})(?![\p{L}\p{N}])",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])",
    "card": r"(?<![\p{L}\p{N}+])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PHONES)})",
    "ssn": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{_ANY_TITLE})\.? {WORD}(?: {WORD})?|(?:{_COMMON}) {WORD})",
}

ANY = "|".join(PATTERNS.values())

#: Everything but persons, and all runs of capitalised words, in which a document's names are looked up.
ANY_OR_WORDS = "|".join([*(p for kind, p in PATTERNS.items() if kind != "person"), rf"(?<![\p{{L}}\p{{N}}]){WORD}(?: {WORD})*+"])

#: What precedes the national part of a phone number: the country's code or the one for long distance, and a zero.
BEFORE_NATIONAL = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|1(?=[0-9]{10}$))?0?"

#: Tries in which surrogates keep the length of their entity.  Each later one makes them a character longer.
SAME_LENGTH = 6


def kind_of(entity: Column) -> Column:
    """Which pattern an entity found by ``ANY`` belongs to; null for long numbers that cannot be cards."""
    kind = F.lit("person")
    for name, sign in (("phone", r"^[+(0-9]"), ("ssn", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), ("ip", r"^[0-9]+(\.[0-9]+){3}$"), ("secret", r"^(?=.*[a-fA-F]|[0-9]{20})[0-9a-fA-F]{32,}$"), ("email", "@"), ("access key", r"^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35})$"), ("password", f"^{PASSWORD}")):
        kind = F.when(entity.rlike(sign), name).otherwise(kind)
    digits = F.regexp_replace(entity, "[ -]", "")
    # Book numbers and times have 13 digits but no leading 4, or a leading 1.  A card number of the usual length counts
    # with a mistyped digit too, any other needs the right check digit.
    card = digits.rlike("^([2-9][0-9]{15}|4[0-9]{12}|[2-9][0-9]{13,18})$") & (
        (F.length(digits) == 16) | F.call_function("luhn_check", digits)
    )
    return F.when(entity.rlike(r"^[0-9]([ -]?[0-9]){12,18}$"), F.when(card, "card")).otherwise(kind)


def entities_in(mention: Column) -> Column:
    """``kind, entity`` of each entity in a match of ``ANY``: the names of a person, else the match itself."""
    kind = kind_of(mention)
    one = lambda kind, entity: F.struct(kind.alias("kind"), entity.alias("entity"))
    words = F.split(F.regexp_replace(mention, rf"^(?:{_ANY_TITLE})\.? ", ""), " ")
    given_kind = F.lit("name")
    for gender in ("male", "female"):
        given_kind = F.when(mention.rlike(rf"^(?:{'|'.join(TITLES[gender])})\.? "), f"{gender} name").otherwise(given_kind)
    for gender in ("male", "female"):
        given_kind = F.when(words[0].isin(*COMMON[gender]), f"{gender} name").otherwise(given_kind)
    surname = one(F.lit("surname"), F.element_at(words, -1))
    names = F.when(F.size(words) > 1, F.array(one(given_kind, words[0]), surname)).otherwise(F.array(surname))
    return F.when(kind == "person", names).when(kind.isNotNull(), F.array(one(kind, mention)))


def identity(entity: Column, kind: Column) -> Column:
    """What all ways of writing one entity have in common.

    That is the digits of a number (the national ones of a phone number), a
    password or key itself, and lower-case text otherwise.
    """
    return (
        F.when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, "[^0-9+]", ""), BEFORE_NATIONAL, ""))
        .when(kind.isin("card", "ssn"), F.regexp_replace(entity, "[^0-9]", ""))
        .when(kind == "password", F.regexp_replace(entity, f"^{PASSWORD}", ""))
        .when(kind == "access key", entity)
        .otherwise(F.lower(entity))
    )


def byte(digest: Column, i: Column | int) -> Column:
    """The ``i``-th byte of a hexadecimal digest, starting over at its end."""
    return F.conv(F.substr(digest, F.pmod(F.lit(i), F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def pick(options: tuple[str, ...] | str, at: Column) -> Column:
    """One of some words or characters."""
    return F.element_at(F.array(*map(F.lit, options)), at % len(options) + 1)


def digit_sum(digits: Column) -> Column:
    """The checksum of a card number: each second digit from the right counts double."""
    def add(total, i):
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def surrogate(identity: Column, kind: Column, digest: Column, tries: Column) -> Column:
    """The surrogate of an identity, in the same normal form.

    Short entities, and those of signs alone, may need more characters to get a
    surrogate of their own.  Secrets and access keys are long enough as they are.
    """
    places = F.sequence(F.lit(1), F.length(identity))
    tail = F.when(kind == "email", F.length(F.substring_index(identity, ".", -1)) + 1).otherwise(0)
    head = F.when(kind.isin("card", "phone"), 1).when(kind == "access key", 4).otherwise(0)
    hexadecimal = identity.rlike("^[0-9a-fA-F]+$")

    def turned(i):
        old = F.substr(identity, i, F.lit(1))
        new = F.when(old.between("0", "9"), pick("0123456789", byte(digest, i)))
        new = new.when(hexadecimal & F.lower(old).between("a", "f"), pick("abcdef", byte(digest, i)))
        new = new.when(old.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшщыэюя", byte(digest, i)))
        new = new.when(old.rlike(r"\p{IsGreek}"), pick("αβγδεζηθικλμνξοπρστυφχψω", byte(digest, i)))
        new = new.when(old.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", byte(digest, i)))
        new = F.when(old != F.lower(old), F.upper(new)).otherwise(new)
        return F.when((i <= head) | (i > F.length(identity) - tail), old).otherwise(F.coalesce(new, old))

    text = F.array_join(F.transform(places, turned), "")
    more = F.substr(digest, F.lit(1), F.greatest(tries - SAME_LENGTH + 1, F.lit(0)))
    more_digits = F.translate(more, "abcdef", "012345")
    before = F.when(kind == "email", more).otherwise("")
    after = F.when(kind.isin("card", "phone", "ssn"), more_digits).when(kind == "password", more).otherwise("")
    text = F.concat(before, text, after)

    def checked(text):  # with the check digit that makes it as valid as before
        last = F.substr(text, F.length(text), F.lit(1)).cast("int")
        digit = F.pmod(last + digit_sum(identity) - digit_sum(text), F.lit(10)).cast("string")
        return F.concat(F.substr(text, F.lit(1), F.length(text) - 1), digit)

    card = F.element_at(F.transform(F.array(text), checked), 1)  # the text is made once, not at each use

    def octet(part, i):  # as many digits as before, unless no free address of that shape was found
        low = F.when(tries >= SAME_LENGTH, 0).otherwise(F.element_at(F.array(F.lit(0), F.lit(10), F.lit(100)), F.length(part)))
        high = F.when(tries >= SAME_LENGTH, 256).otherwise(F.element_at(F.array(F.lit(10), F.lit(100), F.lit(256)), F.length(part)))
        wide = byte(digest, i * 2) * 256 + byte(digest, i * 2 + 1)
        return (low + wide % (high - low)).cast("string")

    ip = F.array_join(F.transform(F.split(identity, r"\."), octet), ".")
    ip = F.when(tries >= 3 * SAME_LENGTH, F.concat(ip, F.lit("-"), more_digits)).otherwise(ip)  # hardly any address is free
    return F.when(kind == "ip", ip).when(kind == "card", card).when(kind.endswith("name"), name(identity, kind, digest, tries)).otherwise(text)


def name(identity: Column, kind: Column, digest: Column, tries: Column) -> Column:
    """A given name of the same gender or a surname, in the same script; longer if shorter ones were taken."""
    found = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        made = lambda n: F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: pick(syllables, byte(digest, i))), "")
        more = F.when(tries > 0, made(tries)).otherwise("")
        new = made(tries + 3)
        for kinds, genders in (("male name", ["male"]), ("female name", ["female"]), ("name", ["male", "female"])):
            given = [n for gender in genders for n in GIVEN[gender, script]]
            new = F.when(kind == kinds, F.concat(F.lower(pick(given, byte(digest, 0))), more)).otherwise(new)
        found = F.when(identity.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"), new).otherwise(found)
    return found


def written(entity: Column, kind: Column, new: Column) -> Column:
    """A surrogate written the way the entity was: its separators and capitals.

    What a surrogate has more than the entity stands before a mail address and
    after a number.  What precedes the national part of a phone number stays.
    """
    number = kind.isin("card", "phone", "ssn")
    digits = lambda part: F.length(F.regexp_replace(part, "[^0-9]", ""))
    before = F.when(kind == "email", F.length(new) - F.length(entity)).otherwise(0)
    country = F.when(kind == "phone", digits(entity) - F.length(identity(entity, kind))).otherwise(0)

    def character(i):
        old = F.substr(entity, i, F.lit(1))
        at = F.when(number, digits(F.substr(entity, F.lit(1), i)) - country).otherwise(i + before)
        put = F.when(at > 0, F.substr(new, at, F.lit(1))).otherwise(old)
        put = F.when(old != F.lower(old), F.upper(put)).otherwise(put)
        return F.when(old.rlike(r"[\p{L}\p{N}]"), put).otherwise(old)

    text = F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), character), "")
    after = F.when(number, F.substr(new, digits(entity) - country + 1)).otherwise("")
    text = F.concat(F.substr(new, F.lit(1), before), text, after)
    name = F.when(entity == F.upper(entity), F.upper(new)).otherwise(F.initcap(new))
    password = F.concat(F.regexp_extract(entity, f"^{PASSWORD}", 0), new)
    as_is = kind.isin("ip", "access key")
    return F.when(as_is, new).when(kind.endswith("name"), name).when(kind == "password", password).otherwise(text)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, new``: a surrogate of its own for each distinct entity.

    A surrogate that two entities drew, or that is itself an entity of the
    corpus, goes to nobody but the first of the two; the others draw again until
    none is left.  That ends for every shape, as later surrogates get longer.
    """
    wanted = entities.select("kind", "identity").distinct().checkpoint()
    real = wanted.select("kind", F.col("identity").alias("new"))
    left, settled = wanted, None
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", F.col("tries").cast("string")), 512)
    draw = surrogate(F.col("identity"), F.col("kind"), F.col("digest"), F.col("tries"))
    for tries in count():
        drawn = left.withColumn("tries", F.lit(tries)).withColumn("digest", digest).withColumn("new", draw)
        first = F.row_number().over(Window.partitionBy("kind", "new").orderBy("identity")) == 1
        taken = real if settled is None else real.unionByName(settled.select("kind", "new"))
        free = drawn.withColumn("first", first).where("first").drop("first").join(taken, ["kind", "new"], "left_anti")
        free = free.select("kind", "identity", "new").checkpoint()
        settled = free if settled is None else settled.unionByName(free)
        left = left.join(free, ["kind", "identity"], "left_anti").checkpoint()
        if left.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with each entity in ``text`` replaced, and ``n_replaced``, the number of places.

    All other text stays as it is.  A null text stays null with 0 places.
    Repeated rows are treated alike, other
    columns are kept (a column named ``n_replaced`` is replaced), an empty table
    gives an empty result.  A name counts from its first mention with a title or
    after a common given name; all its words are then replaced throughout the
    document where they are capitalised.  Who holds ``key`` can link surrogates
    to entities, so keep it secret.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_replaced")
    mentions = lambda pattern: F.regexp_extract_all(docs["text"], F.lit(pattern), F.lit(0))
    found = docs.select("doc_id", F.explode(F.array_distinct(mentions(ANY))).alias("mention"))
    found = found.select("doc_id", F.inline(entities_in(F.col("mention")))).distinct().checkpoint()
    entities = found.select("kind", "entity").distinct().withColumn("identity", identity(F.col("entity"), F.col("kind"))).checkpoint()
    new = entities.join(surrogates(entities, key), ["kind", "identity"])
    new = new.select("kind", "entity", written(F.col("entity"), F.col("kind"), F.col("new")).alias("new")).checkpoint()
    of_doc = (
        found.join(new, ["kind", "entity"])
        .groupBy("doc_id", "entity")
        .agg(F.min(F.struct("kind", "new")).alias("by"))  # a word may be one person's given name and another's surname
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("entity", "by.new"))).alias("swap"),
            F.bool_or(F.col("by.kind").endswith("name")).alias("named"),
        )
    )

    def swapped(mention):
        new_word = lambda word: F.coalesce(F.try_element_at(of_doc["swap"], word), word)
        by_word = F.array_join(F.transform(F.split(mention, " "), new_word), " ")
        return F.coalesce(F.try_element_at(of_doc["swap"], mention), by_word)

    def replaced(pattern):
        rest, new = F.split(docs["text"], pattern, -1), F.transform(mentions(pattern), swapped)
        return F.array_join(F.zip_with(rest, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    places = lambda pattern: F.size(F.filter(mentions(pattern), lambda m: swapped(m) != m))
    # Columns are named by their table, as ``docs`` may have any others.
    by_need = lambda make: F.when(of_doc["named"], make(ANY_OR_WORDS)).when(of_doc["swap"].isNotNull(), make(ANY))
    text = F.when(of_doc["swap"].isNotNull(), by_need(replaced)).otherwise(docs["text"]).alias("text")
    return docs.join(of_doc, docs["doc_id"].eqNullSafe(of_doc["of_doc"]), "left").select(
        *[text if c == "text" else docs[c] for c in docs.columns],
        F.when(docs["text"].isNotNull(), F.coalesce(by_need(places), F.lit(0))).otherwise(0).alias("n_replaced"),
    )
