"""Chat formatting: the best branches of reply trees as single training texts.

Messages form trees by ``parent_id``.  Iterative self-joins double the distance each message
looks up its tree, so a tree of depth d takes log2(d) rounds, whatever its number of paths.
The scores gathered on the way rank the leaves; only the chosen leaves' paths are then spelled
out and formatted.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>`` with a line break.
In roles and texts a backslash is put between ``<`` and ``turn`` or ``/turn`` (one more if
some are there already), so no text can open or close a turn and the exact text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

OPEN, CLOSE = "<turn>", "</turn>\n"
MESSAGE_COLUMNS = ("tree_id", "message_id", "parent_id", "role", "text", "score")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    role = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(role, F.lit("\\\\"), F.lit("\\"))


def path_scores(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every message the score of its path from the root, and the jumps to its ancestors.

    The first result has ``tree_id, message_id, path_score, depth``; the second
    ``tree_id, message_id, up, level`` with the ancestor 2**level steps up.  A message whose
    parent is not there counts as a root.  Messages on a cycle reach no root and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    step = stored(
        nodes.join(parents, ["tree_id", "parent_id"], "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
                F.col("score").alias("path_score"), F.lit(1).cast("long").alias("depth")), "reply-steps")
    total, jumps, level = messages.count(), None, 0
    while True:
        climbing = step.filter(F.col("up").isNotNull())
        jump = climbing.select("tree_id", "message_id", "up", F.lit(level).alias("level"))
        jumps = jump if jumps is None else jumps.unionByName(jump)
        if not climbing.count() or 2 ** level > total:
            return step.filter(F.col("up").isNull()).drop("up"), jumps
        above = step.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                            F.col("path_score").alias("more"), F.col("depth").alias("steps"))
        step = stored(
            step.join(above, ["tree_id", "up"], "left")
            .select("tree_id", "message_id", F.col("next").alias("up"),
                    (F.col("path_score") + F.coalesce("more", F.lit(0.0))).alias("path_score"),
                    (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth")), "reply-steps")
        level += 1


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    Branches are ranked by the sum of their messages' scores, then by length, then by the
    smaller leaf id.  Returns ``tree_id, branch`` (from 1), ``message_id, depth``.
    """
    scores, jumps = path_scores(messages)
    parents = messages.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), F.desc("depth"), "message_id")
    on_path = (
        scores.join(parents, ["tree_id", "message_id"], "left_anti")
        .withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
        .select("tree_id", "branch", "message_id")
    )
    levels = jumps.agg(F.max("level")).first()[0]
    for level in range(0 if levels is None else levels + 1):
        up = jumps.filter(F.col("level") == level).select("tree_id", "message_id", "up")
        on_path = stored(on_path.unionByName(
            on_path.join(up, ["tree_id", "message_id"]).select("tree_id", "branch", F.col("up").alias("message_id"))
        ), "reply-paths")
    return on_path.join(scores.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"])


def format_branches(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One training text per chosen branch: ``tree_id, branch, formatted, loss_spans``.

    ``messages`` has the columns of ``MESSAGE_COLUMNS``, with ids unique in their tree; null
    texts and roles count as empty, null scores as 0, other columns are ignored.
    ``loss_spans`` lists, in order, where the texts of the role ``learn_from`` lie in
    ``formatted``: byte offset from 0 and number of bytes.
    """
    messages = stored(messages.select(*MESSAGE_COLUMNS), "messages")
    content = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                              F.coalesce("text", F.lit("")).alias("text"))
    before = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    head, text = F.concat(F.lit(OPEN), _escape_role(F.col("role")), F.lit("\n")), escape(F.col("text"))
    turns = (
        best_paths(messages, branches).join(content, ["tree_id", "message_id"])
        .select("tree_id", "branch", "depth", "role", head.alias("head"), text.alias("text"))
        .withColumn("turn", F.concat("head", "text", F.lit(CLOSE)))
        .withColumn("start", F.coalesce(F.sum(F.octet_length("turn")).over(before), F.lit(0)) + F.octet_length("head"))
        .withColumn("span", F.when(F.col("role") == learn_from,
                                   F.struct("start", F.octet_length("text").cast("long").alias("length"))))
    )
    gathered = turns.groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
    return gathered.select(
        "tree_id", "branch", F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        _unescape_role(F.substring_index(F.substr(part, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order, with nothing between them."""
    data = F.encode(formatted, "UTF-8")
    return F.array_join(F.transform(spans, lambda span: unescape(F.decode(
        F.substring(data, (span["start"] + 1).cast("int"), span["length"].cast("int")), "UTF-8"))), "")


def threads(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees of one branch each.

    Rows are ordered by turn (null first), then role and text, and each answers the one before;
    repeated rows are turns of their own.  Rows without ``conv_id`` are left out.
    """
    turns = turns.filter("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result."""
    read = format_branches(threads(turns)).select(
        F.col("tree_id").alias("conv_id"), F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
