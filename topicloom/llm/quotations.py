"""Chat transcripts from threads whose messages quote each other, with built-in functions only.

Mail and forum replies repeat what they answer behind ``>`` marks. That shows which message each
one answers, and would teach a model to parrot. So quotes are traced to their originals, used to
order the conversation, and then removed.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.expressions import let, text_or_empty
from topicloom.operators.lookup import LookupTable
from topicloom.operators.ranking import add_global_rank
from topicloom.runtime import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
# The line that introduces a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?i)\b(?:wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END_PATTERN = r"[.!?]\s"


def infer_reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to`` for every message that quotes show to be a reply.

    Quoted sentences and lines are normalised, hashed and joined to the turn that first wrote them
    in the same conversation, so quotes may be partial or wrapped anew. Each level of a quote is
    traced to the earlier turn with most matching text, the later one on a tie. A message answers
    its shallowest traced level. If it has none, it answers the level that others quote within it.

    There is one original per passage, so a passage that is repeated everywhere multiplies no rows.
    """
    placed = messages.select("conv_id", "turn", text_or_empty()).dropna()
    originals = _extract_passages(placed, quoted=False).groupBy("conv_id", "passage")
    originals = originals.agg(F.min("turn").alias("origin"))
    quotes = _extract_passages(placed.filter(F.col("text").contains(">")), quoted=True)
    traced = (
        quotes.distinct()
        .join(originals, ["conv_id", "passage"])
        .filter("origin < turn")
    )
    support = traced.groupBy("conv_id", "turn", "depth", "origin").agg(
        F.sum("size").alias("size")
    )
    levels = support.groupBy("conv_id", "turn", "depth").agg(
        F.max_by("origin", F.struct("size", "origin")).alias("origin")
    )

    outer = F.lag(F.struct("depth", "origin")).over(
        Window.partitionBy("conv_id", "turn").orderBy("depth")
    )
    claims = levels.withColumn("outer", outer).filter(
        "outer is null or (outer.depth = depth - 1 and outer.origin > origin)"
    )
    claims = claims.select(
        "conv_id",
        F.coalesce("outer.origin", "turn").alias("turn"),
        F.col("outer").isNull().alias("first_hand"),
        "origin",
    )
    best = F.max_by("origin", F.struct("first_hand", "origin"))
    return claims.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def format_conversations(
    messages: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 512
) -> DataFrame:
    """``conv_id``, ``part``, ``piece``, quote-free ``messages`` in reply order, and chat ``text``.

    A message has ``turn``, ``role``, ``text`` and ``reply_to``. It is followed by its replies and
    theirs, earlier ones first. One without a link has a null ``reply_to``, and follows on from the
    turn before it. ``template`` takes a role and a text.

    Turns count from 0, and a conversation comes in parts of ``turns_per_part`` turns, so that none
    has to fit in one task. Links reach across parts; a reply to an earlier part starts a thread.

    Repeated rows count once. Others that share a turn go by role and text, and share a link.
    A result row holds up to ``2 * turns_per_part`` messages. A part with more is cut into
    consecutive pieces of its reply order, numbered from 0, which end to end are its transcript.

    A null text is empty and a null role is "unknown". A message without a conversation or turn
    stands alone, with a null ``part``. Quotes without an original are removed all the same, but
    fenced code is never a quote. An empty table gives an empty one.
    """
    is_placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    part = F.when(is_placed, F.floor(F.col("turn") / turns_per_part))
    place = (
        F.col("conv_id"),
        part.alias("part"),
        F.xxhash64("conv_id", part).alias("place"),
    )
    own = F.xxhash64("turn", "role", "text").alias("own")
    piece_size = 2 * turns_per_part
    sizes = messages.filter(is_placed).select(*place, own).groupBy("place")
    sizes = sizes.agg(F.count_distinct("own").alias("crowd"))
    crowded = LookupTable(sizes.filter(F.col("crowd") > piece_size), "place", 8)

    role = F.coalesce("role", F.lit("unknown")).alias("role")
    message = F.struct(
        "turn", role, _strip_quotes(text_or_empty()).alias("text")
    ).alias("message")
    bodies = messages.select(*place, own, message)
    links = infer_reply_links(messages).select(*place, "turn", "reply_to")
    if crowded.table.isEmpty():
        parts = _collect_whole_parts(bodies, links)
    else:
        bodies = crowded.join(bodies, "left")
        links = materialize(crowded.join(links, "left"), "links")
        fits = F.col("crowd").isNull()
        parts = _collect_whole_parts(bodies.filter(fits), links.filter(fits))
        parts = parts.unionByName(
            _split_parts_into_pieces(
                bodies.filter(~fits), links.filter(~fits), piece_size
            )
        )
    turns = F.transform(
        "messages", lambda one: F.format_string(template, one.role, one.text)
    )
    return parts.withColumn("text", F.concat_ws("", turns))


def _collect_whole_parts(bodies: DataFrame, links: DataFrame) -> DataFrame:
    """Each part as one piece, gathered in a row and ordered there."""
    bodies = bodies.withColumn("alone", F.when(F.col("part").isNull(), F.col("own")))
    links = links.select("conv_id", "part", F.struct("turn", "reply_to").alias("link"))
    parts = bodies.unionByName(links, allowMissingColumns=True).groupBy(
        "conv_id", "part", "alone"
    )
    parts = parts.agg(
        F.sort_array(F.collect_set("message")).alias("messages"),
        F.map_from_entries(F.collect_list("link")).alias("links"),
    )

    def with_links(links: Column) -> Column:
        return F.transform(
            "messages",
            lambda one: one.withField("reply_to", F.try_element_at(links, one.turn)),
        )

    ordered = let(let(F.col("links"), with_links), _sort_by_reply_order).alias(
        "messages"
    )
    return parts.select(
        "conv_id", "part", F.lit(0).cast("long").alias("piece"), ordered
    )


def _split_parts_into_pieces(
    bodies: DataFrame, links: DataFrame, piece_size: int
) -> DataFrame:
    """Each part in consecutive pieces of its reply order, without gathering it in one task.

    Replies go to the first message of a turn, and an unlinked turn follows on from the last. So
    all messages of a turn but the first stay together, and it is enough to order two runs a turn.
    A message's position is then the start of its run plus its rank within the run.
    """
    rows = bodies.select("conv_id", "part", "message.*").distinct()
    rows = add_global_rank(rows, ["conv_id", "turn", "role", "text"])
    turns = rows.groupBy("conv_id", "part", "turn").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("count")
    )
    turns = turns.join(links, ["conv_id", "part", "turn"], "left")
    lengths = F.array_remove(F.array(F.lit(1), F.col("count") - 1), 0)
    runs = turns.select("*", F.posexplode(lengths).alias("run", "length"))
    run = F.struct("turn", "run", "length", "first_rank", "reply_to")
    runs = runs.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(run)).alias("runs")
    )
    runs = runs.select(
        "conv_id", "part", F.posexplode(_sort_by_reply_order(F.col("runs")))
    )
    end = F.sum("col.length").over(Window.partitionBy("conv_id", "part").orderBy("pos"))
    runs = runs.select("conv_id", "col.*", (end - F.col("col.length")).alias("start"))

    slot = F.struct("conv_id", "turn").alias("slot")
    starts = runs.groupBy(slot, "first_rank", "reply_to").agg(
        F.min("start").alias("first_start"), F.max("start").alias("rest_start")
    )
    rows = LookupTable(starts, "slot", 32).join(rows.select("*", slot))
    behind = F.col("rank") - F.col("first_rank")
    position = F.when(behind == 0, F.col("first_start")).otherwise(
        F.col("rest_start") + behind - 1
    )
    message = F.struct("turn", "role", "text", "reply_to").alias("message")
    entries = F.collect_list(F.struct(position.alias("position"), message))
    pieces = rows.groupBy(
        "conv_id", "part", F.floor(position / piece_size).alias("piece")
    )
    return pieces.agg(F.sort_array(entries).message.alias("messages"))


def _parse_quote_levels(text: Column) -> Column:
    """The lines of a text with their quote ``depth`` and ``content``, without attribution lines."""

    def parse(line: Column, fenced: Column) -> Column:
        marks = F.when(fenced, "").otherwise(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        )
        return let(
            marks,
            lambda marks: F.struct(
                F.regexp_count(marks, F.lit(">")).alias("depth"),
                F.substr(line, F.length(marks) + 1).alias("content"),
            ),
        )

    def without_attributions(lines: Column) -> Column:
        def stays(line: Column, at: Column) -> Column:
            below = F.greatest(
                line.depth, F.get(lines, at + 1).depth, F.get(lines, at + 2).depth
            )
            return (below == line.depth) | ~line.content.rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, stays)

    # Every second stretch between fences is code.
    stretches = F.split(F.concat(F.lit("\n"), text), "\n(?=```)")
    lines = F.transform(
        stretches,
        lambda stretch, at: F.transform(
            F.split(stretch, "\n"), lambda x: parse(x, at % 2 == 1)
        ),
    )
    return let(F.flatten(lines), without_attributions)


def _strip_quotes(text: Column) -> Column:
    """A message's own lines, with the gaps closed. One without a quote is left as it is."""

    def own_text(lines: Column) -> Column:
        own = F.array_join(F.filter(lines, lambda line: line.depth == 0).content, "\n")
        tidied = F.btrim(F.regexp_replace(own, r"\n[\r\n]*\n", "\n\n"), F.lit("\r\n"))
        return F.when(F.array_max(lines.depth) > 0, tidied).otherwise(text)

    return F.when(
        text.contains(">"), let(_parse_quote_levels(text), own_text)
    ).otherwise(text)


def _extract_passages(messages: DataFrame, quoted: bool) -> DataFrame:
    """The hash, ``size`` and ``depth`` of each quoted, or each own, sentence and line."""

    def paragraphs_and_lines(lines: Column) -> Column:
        """Both as ``<depth> <content>``. A paragraph ends at a blank line or a new depth."""

        def tagged(line: Column) -> Column:
            return F.concat_ws(" ", line.depth, line.content)

        def continued(line: Column, at: Column) -> Column:
            goes_on = (F.get(lines, at - 1).depth == line.depth) & line.content.rlike(
                r"\S"
            )
            opening = F.concat(F.lit("\n"), tagged(line))
            return F.when(goes_on, F.concat(F.lit(" "), line.content)).otherwise(
                opening
            )

        paragraphs = F.split(F.concat_ws("", F.transform(lines, continued)), "\n")
        return F.array_union(F.array_remove(paragraphs, ""), F.transform(lines, tagged))

    stretches = let(_parse_quote_levels(F.col("text")), paragraphs_and_lines)
    rows = messages.select(
        "conv_id", "turn", F.explode_outer(stretches).alias("stretch")
    )
    fields = F.split("stretch", " ", 2)
    rows = rows.withColumns(
        {"depth": fields[0].cast("int"), "stretch": F.lower(fields[1])}
    )
    sentences = F.transform(
        F.split("stretch", _SENTENCE_END_PATTERN),
        lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
    )
    rows = rows.filter("depth > 0" if quoted else "depth = 0")
    rows = rows.withColumn("sentence", F.explode(F.array_remove(sentences, "")))
    sentence = F.xxhash64("sentence").alias("passage"), F.length("sentence").alias(
        "size"
    )
    return rows.select("conv_id", "turn", "depth", *sentence)


def _sort_by_reply_order(messages: Column) -> Column:
    """Sort messages that are in turn order by their path of positions from their thread's start."""

    def ordered(turns: Column) -> Column:
        def add_path(paths: Column, message: Column) -> Column:
            answered = F.array_position(turns, message.reply_to).cast("int")
            parent = F.coalesce(answered, F.size(paths)) - 1
            above = F.coalesce(F.get(paths, parent), F.array().cast("array<int>"))
            return F.concat(paths, F.array(F.concat(above, F.array(F.size(paths)))))

        paths = F.aggregate(messages, F.array().cast("array<array<int>>"), add_path)
        entries = F.zip_with(
            paths,
            messages,
            lambda path, one: F.struct(path.alias("path"), one.alias("message")),
        )
        return F.sort_array(entries).message

    return let(messages.turn, ordered)
