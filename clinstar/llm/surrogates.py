r"""Personal data in texts, replaced by keyed surrogates.

Every detected entity gets a replacement of its own kind: an e-mail address
becomes an e-mail address, a card number a card number with a valid check
digit, a woman's name in Cyrillic letters another such name.  Replacements
follow from a secret key and the entity alone, so the same entity has the
same surrogate in every document, and nobody without the key can reverse or
repeat them.

Two entities must not share a surrogate, and no surrogate may be an entity
that really occurs.  The distinct entities of the corpus are checked for it;
those that collide draw again.  They are few, and only their documents are
joined with the list of second draws.  Names are checked part by part, so a
family keeps one surname of its own whatever the given names.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

#: Forms of address that introduce a name, by gender.
MALE_TITLES = ("Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor",
               "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Madame", "Mademoiselle",
                 "Señora", "Señorita", "Госпожа", "Κυρία")
#: Titles of men and women.
OTHER_TITLES = ("Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор")
_TITLE = rf"(?:(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.?\s){{1,4}}"
#: Capitalized words that follow a name without belonging to it.
_NO_NAME = ("(?!(?:A|An|And|As|At|But|By|For|From|He|Her|His|I|If|In|Is|It|Its|Of|On|Or|She|So|That|The|"
            "Their|Then|There|They|This|To|Was|We|When|Who|With|You|Der|Die|Das|Er|Es|Sie|Und|Le|La|"
            r"Les|Il|Elle|Et|El|Los|Las|Y|В|И|Он|Она|На|Ο|Η|Το|Και)(?![\p{L}\p{M}'’-]))")
#: One part of a name: Smith, McDonald, O'Brien, Smith-Jones.
_PART = (r"\p{Lu}(?:[\p{L}\p{M}]++|(?=['’]\p{Lu}))(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+")
#: Initials and small words before a part: J. R. Smith, van der Berg.
_BEFORE_PART = (r"(?:(?:(?:\p{Lu}\.)+|van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|al|ter|zu)"
                r"\s){0,4}")
_NAME = rf"{_BEFORE_PART}{_PART}(?:\s{_NO_NAME}{_BEFORE_PART}{_PART}){{0,4}}"
#: Words that introduce a secret, up to its first character.  More may stand before
#: them, as in access_token or clientSecret.
_SECRET_LABEL = (r"(?i:token|password|passwd|passphrase|secret|(?:api|access|private)[_-]?key)"
                 r"(?i:[_-](?:access|key|base|value)){0,3}[\"']?\s{0,3}[=:]{1,2}>?\s{0,3}[\"']?+")


def _quoted(mark: str) -> str:
    """What follows an opening quotation mark, up to the closing one in the same line."""
    plain = rf"[^{mark}\\\n]*+"
    return rf"(?<={mark})(?=[^{mark}\n]{{4}}){plain}(?:\\.{plain}){{0,99}}(?={mark})"


#: A secret: all between quotation marks, or all up to a space but for closing marks.
#: Without quotation marks, words of less than eight characters need a digit.
_SECRET = (rf"(?:{_quoted(chr(34))}|{_quoted(chr(39))}"
           r"|(?=\S{8}|\S{0,6}\d)\S{4,}(?<![\s\"'.,;:!?)\]}>]))")
#: What is detected, in order of precedence; the first that matches wins.
#: Titles and labels belong to the match, which spares a look back from every letter.
#: Groups repeat a bounded number of times or possessively: Java matches others recursively
#: and runs out of stack on long texts.
PATTERNS = {
    "name": rf"\b{_TITLE}{_NAME}",
    "secret": rf"\bAKIA[0-9A-Z]{{16}}\b|{_SECRET_LABEL}{_SECRET}",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,60}\.[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
#: From this draw on, forms with few values, such as short numbers, grow by a digit a draw.
_LONGER_FROM = 8
_SYLLABLES = {
    "latin": "ba de fi go lu ma ne ri so tu va le mi no ra sel".split(),
    "cyrillic": "ба де фи го лу ма не ри со ту ва ле ми но ра сел".split(),
    "greek": "βα δε φι γο λου μα νε ρι σο του βα λε μι νο ρα σελ".split(),
}
_ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("νος", "να")}
"""Endings of a man's and a woman's name."""


def _any_entity() -> str:
    return "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(entity: Column, role: Column) -> Column:
    """Kind of a matched entity, from its introduction or else from its own form."""
    tests = [("name", role.isin("man", "woman", "mention")),
             ("secret", role == "secret"),
             ("email", entity.contains("@")),
             ("ip", entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")),
             ("ssn", entity.rlike(r"^\d{3}-\d{2}-\d{4}$")),
             ("phone", entity.rlike(r"^(\+|\()") | entity.rlike(r"^\d{3}-\d{3}-\d{4}$")),
             ("card", entity.rlike(r"^\d[\d -]{11,36}$")),
             ("iban", entity.rlike(r"^[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3}")
              & ~entity.startswith("AKIA"))]
    return reduce(lambda found, test: F.when(test[1], F.lit(test[0])).otherwise(found),
                  reversed(tests), F.lit("secret"))


def _draw(key: str, entity: Column, draw: Column) -> Column:
    """128 hex digits that only the holder of ``key`` can derive."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), draw.cast("string"), entity).cast("binary"), 512)
    return F.sha2(F.concat(F.lit(key), inner).cast("binary"), 512)


def _number(digits: Column, place: Column | int, below: int) -> Column:
    """A number from 0 to ``below`` - 1 out of two of the hex digits."""
    at = place if isinstance(place, Column) else F.lit(place)
    return (F.conv(F.substr(digits, F.pmod(at * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")
            % below)


def _letter(first: str, offset: Column) -> Column:
    return F.char(F.lit(ord(first)) + offset)


def _same_form(entity: Column, digits: Column, keep: int = 0) -> Column:
    """Other digits for digits and other letters for letters; the first ``keep`` stay."""
    def change(c: Column, i: Column) -> Column:
        return (F.when(i < keep, c)
                .when(c.rlike("[0-9]"), _number(digits, i, 10).cast("string"))
                .when(c.rlike("[a-f]"), _letter("a", _number(digits, i, 6)))
                .when(c.rlike("[g-z]"), _letter("g", _number(digits, i, 20)))
                .when(c.rlike("[A-Z]"), _letter("A", _number(digits, i, 26)))
                .when(c.rlike(r"[\p{L}\p{N}]"), _letter("a", _number(digits, i, 26))).otherwise(c))
    return F.array_join(F.transform(F.split(entity, ""), change), "")


def _with_check_digit(card: Column) -> Column:
    """``card`` with its last digit set so that the Luhn sum is valid."""
    body = F.reverse(F.split(F.regexp_replace(card, "[^0-9]", ""), ""))
    doubled = F.transform(F.slice(body, 2, 40), lambda c, i: F.when(
        i % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") * 2 / 10).cast("int"))
        .otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(card, F.lit(1), F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def _stem(word: Column, key: str, draw: Column) -> Column:
    """Another name in the script of ``word``, longer by a syllable with each draw."""
    digits = _draw(key, word, draw)

    def made(script: str) -> Column:
        table = F.array(*(F.lit(s) for s in _SYLLABLES[script]))
        return F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), draw + 4), lambda i: F.element_at(table, _number(digits, i, 16) + 1)), ""))
    return _by_script(word, made)


def _by_script(word: Column, value: Callable[[str], Column]) -> Column:
    return (F.when(word.rlike(r"\p{IsCyrillic}"), value("cyrillic"))
            .when(word.rlike(r"\p{IsGreek}"), value("greek")).otherwise(value("latin")))


def _person(name: Column, female: Column, key: str, draw_of: Callable[[Column], Column]) -> Column:
    """Another name for each part of ``name``: the same part is always replaced alike."""
    def part(word: Column, place: Column) -> Column:
        given = F.contains(name, F.lit(" ")) & (place == 0)
        ending = _by_script(word, lambda script: F.when(female, F.lit(_ENDINGS[script][1]))
                            .otherwise(_ENDINGS[script][0]))
        stem = _stem(word, key, draw_of(word))
        return (F.when(word.rlike(r"^\p{Ll}"), word)
                .when(word.endswith("."), F.concat(F.substr(stem, F.lit(1), F.lit(1)), F.lit(".")))
                .when(given, F.concat(stem, ending)).otherwise(stem))
    return F.array_join(F.transform(F.split(name, r"\s"), part), " ")


def surrogate(entity: Column, role: Column, key: str, draw: Column) -> Column:
    """Replacement for one entity that isn't a whole name; ``draw`` counts from 0.

    The role ``part`` stands for a part of a name.
    """
    digits, kind = _draw(key, entity, draw), _kind(entity, role)
    local = F.concat(*(_letter("a", _number(digits, i, 26)) for i in range(10)))
    domain = _draw(key, F.lower(F.substring_index(entity, "@", -1)), F.lit(0))
    host = F.concat(*(_letter("a", _number(domain, i, 26)) for i in range(8)), F.lit(".example"))
    octets = F.concat_ws(".", (_number(digits, 0, 223) + 1).cast("string"),
                         *(_number(digits, i, 256).cast("string") for i in range(1, 4)))
    more = F.substr(F.translate(digits, "abcdef", "012345"), F.lit(1),
                    F.greatest(draw - _LONGER_FROM, F.lit(0)))
    made = (F.when(kind == "email", F.concat(local, F.lit("@"), host))
            .when(kind == "ip", octets)
            .when(kind == "card", _with_check_digit(_same_form(entity, digits, 1)))
            .when(kind == "phone", _same_form(entity, digits, 2))
            .when(kind == "iban", _same_form(entity, digits, 2))
            .when(entity.startswith("AKIA"), _same_form(entity, digits, 4))
            # Short secrets have too few others of their form.
            .when(F.length(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")) < 8, local)
            .otherwise(_same_form(entity, digits)))
    return F.when(role == "part", _stem(entity, key, draw)).otherwise(F.concat(made, more))


def _is_own(part: Column) -> Column:
    """Whether a part of a name tells who it is, unlike initials and small words."""
    return part.rlike(r"^\p{Lu}.*[^.]$")


def _names(entities: Column) -> Column:
    """The parts of the names that titles introduce, each once; null if there are none."""
    people = F.filter(entities, lambda e: e["role"].isin("man", "woman"))
    parts = F.array_distinct(F.filter(F.flatten(F.transform(
        people, lambda e: F.split(e["entity"], r"\s"))), _is_own))
    return F.when(F.size(parts) > 0, parts)


def _with_mentions(names: Column) -> Column:
    """Pattern of all entities and of the known ``names`` wherever they stand."""
    known = F.concat(F.lit("(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.concat(F.lit(_any_entity() + r"|(?<![\p{L}\p{M}\p{N}])(?=\p{Lu})"), known,
                    F.lit(r"(?:\s"), known, F.lit(")*+"))


def _found(text: Column) -> Column:
    """Entities of a text in order; a quick look first spares texts that can't have any."""
    hint = rf"[@0-9=:]|\b{_TITLE}"
    return F.when(text.rlike(hint), F.regexp_extract_all(text, F.lit(_any_entity()), F.lit(0)))


def _between(text: Column) -> Column:
    """The text before, between and after its entities."""
    return F.split(text, _any_entity(), -1)


def _parts(found: Column) -> Column:
    """A match as its introduction, which stays, the entity, and its role.

    The role is what the introduction says: ``man``, ``woman``, ``secret`` or nothing.
    """
    lead = F.regexp_extract(found, rf"^(?:{_TITLE}|{_SECRET_LABEL})", 0)
    return F.struct(lead.alias("lead"), F.substr(found, F.length(lead) + 1).alias("entity"),
                    F.when(lead == "", "").when(~lead.rlike(f"^{_TITLE}"), "secret")
                    .when(lead.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\b"), "woman")
                    .otherwise("man").alias("role"))


def _checked(entities: Column) -> Column:
    """What must have a surrogate of its own: each entity, and of names each telling part."""
    def units(e: Column) -> Column:
        own = F.transform(F.filter(F.split(e["entity"], r"\s"), _is_own), lambda word: F.struct(
            word.alias("entity"), F.lit("part").alias("role")))
        alone = F.array(F.struct(e["entity"].alias("entity"), e["role"].alias("role")))
        return F.when(e["role"].isin("man", "woman"), own).when(e["role"] != "mention", alone).otherwise(
            F.slice(alone, 1, 0))
    return F.array_distinct(F.flatten(F.transform(entities, units)))


def _second_draws(entities: DataFrame, key: str) -> DataFrame:
    """(entity, role, draw) of the entities whose first surrogate is not theirs alone."""
    drawn = stored(entities.withColumn("draw", F.lit(0)).withColumn(
        "surrogate", surrogate(F.col("entity"), F.col("role"), key, F.col("draw"))), "surrogates")
    # Given names get an ending, so what stands before one is taken too.
    endings = "|".join(e for pair in _ENDINGS.values() for e in pair)
    real = entities.select(F.explode(F.array(
        "entity", F.regexp_replace("entity", f"(?:{endings})$", ""))).alias("surrogate")).distinct()
    while True:
        shared = (drawn.groupBy("surrogate").agg(F.min("entity").alias("owner"),
                                                 F.max("entity").alias("other"))
                  .where(F.col("owner") != F.col("other")).select("surrogate", "owner"))
        taken = (drawn.join(real, "surrogate", "left_semi")
                 .select("surrogate", F.lit(None).cast("string").alias("owner")).distinct())
        clashes = stored(shared.unionByName(taken).groupBy("surrogate")
                         .agg(F.when(F.count("owner") == F.count(F.lit(1)), F.min("owner"))
                              .alias("owner")), "clashing-surrogates")
        if clashes.isEmpty():
            return drawn.where("draw > 0").select("entity", "role", "draw")
        again = F.col("clash").isNotNull() & ~F.col("entity").eqNullSafe(F.col("owner"))
        drawn = stored(
            drawn.join(clashes.withColumn("clash", F.lit(True)), "surrogate", "left")
            .select("entity", "role", (F.col("draw") + again.cast("int")).alias("draw"))
            .withColumn("surrogate", surrogate(F.col("entity"), F.col("role"), key,
                                               F.col("draw"))), "surrogates")


def _unit(entity: Column, role: Column) -> Column:
    return F.concat_ws("\x1f", role, entity)


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``id_column``, the ``text`` with surrogates, and the ``replaced`` entities.

    Names that a title introduces are replaced in the
    whole text, also where they stand without it.  ``replaced`` lists the ``kind`` and ``surrogate`` of each entity in the
    order of the text.  Texts without personal data are returned unchanged,
    null as null.  Rows that repeat an id are treated alike, each by its own
    text.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    first = texts.withColumn("entities", _found(F.col("text"))).withColumn(
        "names", F.when(F.size("entities") > 0, _names(F.transform("entities", _parts))))
    # Texts with names are searched again, for the names without a title.
    pattern = _with_mentions(F.col("names"))
    split = (first.withColumn("entities", F.when(F.col("names").isNull(), F.col("entities"))
                              .otherwise(F.regexp_extract_all("text", pattern, F.lit(0))))
             .withColumn("between", F.when(F.col("names").isNotNull(), F.split("text", pattern, -1))
                         .when(F.size("entities") > 0, _between(F.col("text")))))
    mention = lambda e: F.when(
        (e["role"] == "") & F.forall(F.split(e["entity"], r"\s"),
                                     lambda part: F.array_contains(F.col("names"), part)),
        e.withField("role", F.lit("mention"))).otherwise(e)
    parts = F.transform("entities", _parts)
    split = stored(split.withColumn("entities", F.when(F.col("names").isNotNull(),
                                                       F.transform(parts, mention))
                                    .when(F.size("entities") > 0, parts)), "split-texts")
    entities = stored(split.select("id", F.inline(_checked(F.col("entities")))).distinct(), "entities")
    redrawn = stored(_second_draws(entities.select("entity", "role").distinct(), key), "redrawn")
    draws = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        of_document = (entities.join(redrawn, ["entity", "role"])
                       .groupBy(F.col("id").alias("_of"))
                       .agg(F.map_from_entries(F.collect_set(F.struct(
                           _unit(F.col("entity"), F.col("role")), "draw"))).alias("draws")))
        split = split.join(of_document, F.col("id").eqNullSafe(F.col("_of")), "left")
        draws = F.col("draws")
    draw_of = lambda entity, role: F.coalesce(F.try_element_at(draws, _unit(entity, role)), F.lit(0))
    chosen = F.transform("entities", lambda e: F.struct(
        _kind(e["entity"], e["role"]).alias("kind"),
        e["lead"].alias("lead"),
        F.when(e["role"].isin("man", "woman"), _person(
            e["entity"], e["role"] == "woman", key, lambda word: draw_of(word, F.lit("part"))))
        .when(e["role"] != "mention", surrogate(
            e["entity"], e["role"], key, draw_of(e["entity"], e["role"]))).alias("surrogate")))
    split = split.withColumn("replaced", chosen)
    # A mention takes the parts of the surrogate that the name has where its title stands.
    named = F.filter("replaced", lambda r: (r["kind"] == "name") & r["surrogate"].isNotNull())
    people = F.filter("entities", lambda e: e["role"].isin("man", "woman"))
    split = (split.withColumn("known", F.when(F.col("names").isNotNull(), F.flatten(
        F.transform(people, lambda e: F.split(e["entity"], r"\s")))))
        .withColumn("others", F.when(F.col("names").isNotNull(), F.flatten(
            F.transform(named, lambda r: F.split(r["surrogate"], " "))))))
    as_named = lambda entity: F.array_join(F.transform(
        F.split(entity, r"\s"), lambda part: F.element_at(
            F.col("others"), F.array_position("known", part).cast("int"))), " ")
    split = split.withColumn("replaced", F.when(F.col("names").isNull(), F.col("replaced")).otherwise(
        F.zip_with("replaced", "entities", lambda r, e: r.withField(
            "surrogate", F.coalesce(r["surrogate"], as_named(e["entity"]))))))
    pieces = F.transform("between", lambda piece, i: F.concat(
        piece, F.coalesce(F.concat(F.get("replaced", i)["lead"], F.get("replaced", i)["surrogate"]),
                          F.lit(""))))
    named = F.transform("replaced", lambda r: F.struct(r["kind"], r["surrogate"]))
    return split.select(
        F.col("id").alias(id_column),
        F.when(F.col("entities").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
        .alias("text"),
        F.coalesce(named, F.array().cast("array<struct<kind:string,surrogate:string>>"))
        .alias("replaced"))
