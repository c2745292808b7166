"""Finding benchmark items in documents, even when their numbers, names and units were changed.

Texts are reduced to templates, in which such values are typed slots. Windows of the templates
are joined by hash. The matches are then checked for consistency: a question is only the same if
each of its values was replaced by one value throughout. Everything is done by SQL functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from costloom.llm.corpus import prepare_texts, deduplicate_documents, exclude_documents
from costloom.llm.joins import materialize_join_side
from costloom.operators.skew import size_aware_join
from costloom.session import materialize

# Words that are a unit when they follow a number; each also counts with a final "s".
UNITS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup pint quart
    ms second sec minute min hour hr h day week month year mph kph cent dollar euro yen rupee usd
    eur gbp percent degree celsius fahrenheit kelvin joule watt volt amp newton acre hectare byte
    kb mb gb tb
""".split()
# Numbers that are commonly written out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Words that are no name although a sentence or question begins with them.
COMMON_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how i if in is it its let no not of on or she so solve some suppose
    that the their then there these they this to was we were what when where which while who why
    will with you
""".split()

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9](?:[0-9.,]*[0-9])?"
_NAME_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
_NUMBER_SLOT = "<number>"
_NAME_SLOT = "<name>"
_UNIT_SLOT = "<unit>"
_ALIGNMENT_KEYS = ["doc_id", "view", "shift"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.9,
) -> DataFrame:
    """One row for each document and benchmark item (``item_id``, ``text``) that it contains.

    Case and punctuation are ignored. Matching windows of ``window`` tokens that lie at the same
    shift between item and document form an alignment. It counts if at least ``min_consistency``
    of its slots are filled consistently: equal values stay equal, and different names and units
    stay different. A document contains an item if such alignments cover ``min_tokens`` of the
    item's tokens, or all of a shorter item.

    Returns ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens`` and ``changed_slots``,
    which is 0 for a verbatim copy. Items with a null text or fewer than ``window`` tokens match
    nothing, and neither do windows of nothing but slots unless their values match too. A
    repeated item counts once, and a null ``item_id`` is an id like any other.

    A row without an id is left out, and a repeated id counts once, with its greatest text. A null
    text is empty, a long one is taken whole, and other columns are ignored. Without documents
    there are no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = prepare_texts(docs)
    views = materialize(_build_item_views(benchmark))
    index = _hash_windows(views, window, "view").withColumnRenamed(
        "position", "item_position"
    )
    hits = size_aware_join(
        _hash_windows(_with_template(texts), window, "doc_id"), index, ["window_hash"]
    )
    alignments = (
        hits.withColumn("shift", col("position") - col("item_position"))
        .groupBy(*_ALIGNMENT_KEYS)
        .agg(collect_set("item_position").alias("starts"))
    )
    spans = transform("starts", lambda start: sequence(start, start + window - 1))
    covering = alignments.select(
        *_ALIGNMENT_KEYS, array_distinct(flatten(spans)).alias("covered")
    )
    checked = _with_slot_consistency(
        size_aware_join(_with_matched_tokens(covering, texts), views, ["view"])
    )

    item = ["doc_id", "item_id", "item_hash", "item_tokens"]
    # The lower-case view has no name slots, so it must not save what the other view rejects.
    both_views = Window.partitionBy(*item, "shift")
    tokens = (
        checked.withColumn("consistency", F.min("consistency").over(both_views))
        .filter(col("consistency") >= min_consistency)
        .select(*item, inline("pairs"))
        .groupBy(*item, "place")
        .agg(F.min(col("original") != col("found")).alias("changed"))
    )
    matches = tokens.groupBy(*item).agg(
        F.count("*").alias("matched_tokens"), count_if("changed").alias("changed_slots")
    )
    enough = matches.filter(
        col("matched_tokens") >= least(lit(min_tokens), "item_tokens")
    )
    return enough.select(
        "doc_id", "item_id", "matched_tokens", "item_tokens", "changed_slots"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, in which ``contamination`` finds no item."""
    docs = deduplicate_documents(docs)
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def _tokenize(text: str) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _is_number(token: Column) -> Column:
    return (F.ascii(token) <= ord("9")) | lower(token).isin(NUMBER_WORDS)


def _with_template(texts: DataFrame) -> DataFrame:
    """Add each text's ``tokens``, and its ``template`` of lower-case words and slots."""
    units = [*UNITS, *(f"{unit}s" for unit in UNITS)]

    def canonical(token: Column, place: Column) -> Column:
        word = lower(token)
        return (
            when(_is_number(token), _NUMBER_SLOT)
            .when(word.isin(units) & _is_number(get("tokens", place - 1)), _UNIT_SLOT)
            .when(word == token, token)
            .when(token.rlike(_NAME_PATTERN) & ~word.isin(COMMON_WORDS), _NAME_SLOT)
            .otherwise(word)
        )

    tokens = texts.withColumn("tokens", _tokenize("text"))
    return tokens.withColumn("template", transform("tokens", canonical))


def _build_item_views(benchmark: DataFrame) -> DataFrame:
    """Each item's template as written and in lower case, for copies that lost their capitals."""
    items = benchmark.select(
        "item_id",
        xxhash64("item_id", "text").alias("item_hash"),
        explode(array("text", lower("text"))).alias("text"),
    )
    return (
        _with_template(items.filter("text IS NOT NULL"))
        .select(
            xxhash64("item_hash", "template").alias("view"),
            "item_id",
            "item_hash",
            size("tokens").cast("long").alias("item_tokens"),
            transform("tokens", lambda token: lower(token)).alias("tokens"),
            "template",
        )
        .distinct()
    )


def _hash_windows(templated: DataFrame, width: int, key: str) -> DataFrame:
    """One row per window of a template, with its ``position`` and ``window_hash``.

    A window of nothing but slots would match every table of numbers and list of names, so it is
    hashed by its values.
    """

    def hashed(start: Column) -> Column:
        shape = F.slice("template", start, width)
        values = lower(array_join(F.slice("tokens", start, width), " "))
        bare = _is_slot(element_at("template", start)) & forall(shape, _is_slot)
        return when(bare, xxhash64(values)).otherwise(xxhash64(shape))

    count = size("template") - width + 1
    hashes = transform(when(count > 0, sequence(lit(1), count)), hashed)
    return templated.select(key, posexplode(hashes).alias("position", "window_hash"))


def _is_slot(entry: Column) -> Column:
    return entry.startswith("<")


def _with_matched_tokens(alignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the document's tokens at the covered places. Only matched texts are split again."""
    by_document = alignments.groupBy("doc_id").agg(
        collect_list(struct("view", "shift", "covered")).alias("alignments")
    )

    def with_tokens(alignment: Column) -> Column:
        found = transform(
            alignment["covered"],
            lambda place: lower(get("tokens", place + alignment["shift"])),
        )
        return alignment.withField("found", found)

    matched = texts.join(materialize_join_side(by_document), "doc_id")
    # A generator keeps the optimiser from moving the split into the loop over alignments.
    split = matched.withColumn("tokens", explode(array(_tokenize("text"))))
    return split.select("doc_id", inline(transform("alignments", with_tokens)))


def _with_slot_consistency(alignments: DataFrame) -> DataFrame:
    """Add the ``pairs`` of original and found tokens, and the share of consistent slots."""

    def paired(place: Column, found: Column) -> Column:
        return struct(
            place.alias("place"),
            get("template", place).alias("kind"),
            get("tokens", place).alias("original"),
            found.alias("found"),
        )

    def surplus(pairs: Column, side: str) -> Column:
        """How many more distinct pairs there are than distinct values on one side."""
        both = transform(pairs, lambda pair: pair.dropFields("place"))
        one = transform(pairs, lambda pair: concat(pair["kind"], pair[side]))
        return size(array_distinct(both)) - size(array_distinct(one))

    def singular(pair: Column) -> Column:
        for side in ("original", "found"):
            stem = when(pair["kind"] == _UNIT_SLOT, rtrim(pair[side], lit("s")))
            pair = pair.withField(side, stem.otherwise(pair[side]))
        return pair

    slots = transform(F.filter("pairs", lambda pair: _is_slot(pair["kind"])), singular)
    # Two numbers may become equal by chance; two people or units may not.
    identities = F.filter(slots, lambda pair: pair["kind"] != _NUMBER_SLOT)
    conflicts = surplus(slots, "original") + surplus(identities, "found")
    return alignments.withColumn(
        "pairs", zip_with("covered", "found", paired)
    ).withColumn("consistency", 1 - conflicts / greatest(size(slots), lit(1)))
