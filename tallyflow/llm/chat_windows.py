"""Format conversations as training windows that fit a token budget.

Spark computes prefix sums of per-turn token counts and splits each conversation into chunks of
bounded size (*chapters*), so no task holds a conversation of unbounded length. Within a chunk,
a binary search over the prefix sums finds the last turn that fits in each window.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.functions.text import empty_if_null
from tallyflow.llm import chat_template as template
from tallyflow.llm.batches import map_batches
from tallyflow.llm.chat_template import ASSISTANT, SYSTEM, Segment, Tokenizer
from tallyflow.llm.tables import stored
from tallyflow.operators.ordered import (
    OrderedGroups,
    last_before,
    row_number,
    running_sum,
)

_ROWS_PER_BATCH = 128

_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_tokens bigint"
_WINDOW_SCHEMA = """
    conv_id bigint, first_turn bigint, n_repeated int, text string,
    loss_spans array<struct<start int, end int>>, input_ids array<int>, loss_mask array<boolean>"""
_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a training window, including special tokens."""

    max_tokens: int = 2048
    history_tokens: int = 512
    """Maximum number of tokens from complete earlier turns to repeat as context."""
    windows_per_chapter: int = 64

    def __post_init__(self):
        if (
            not 0 <= self.history_tokens < self.max_tokens
            or self.windows_per_chapter < 1
        ):
            raise ValueError(
                "the history must be shorter than a window, and a chapter needs one"
            )


def format_conversations(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), vocabulary: str | None = None
) -> DataFrame:
    """Pack (`conv_id`, `turn`, `role`, `text`) rows into training windows of complete turns.

    Each window starts with `n_repeated` context turns (the latest system turn and recent history),
    followed by new turns from `first_turn` (1-based). It includes the formatted `text` and its
    `input_ids`. `loss_spans` (in code points) and `loss_mask` (per token) cover only new assistant
    responses, so each contributes to the loss exactly once. Turns are never truncated: one that
    exceeds the budget gets its own window, flagged `over_budget`. `vocabulary` is the path to a
    BPE ranks file.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces no windows.
    """
    broadcast_vocab = turns.sparkSession.sparkContext.broadcast(
        template.read_vocabulary(vocabulary)
    )

    def count_tokens(rows: Iterable[dict]) -> Iterator[dict]:
        tokenizer = Tokenizer(broadcast_vocab.value)
        for row in rows:
            segments = template.render_turn(row["role"], row["text"])
            yield row | {
                "n_tokens": sum(len(tokenizer.encode(segment)) for segment in segments)
            }

    def generate_windows(chunks: Iterable[dict]) -> Iterator[dict]:
        tokenizer = Tokenizer(broadcast_vocab.value)
        for chunk in chunks:
            for context_turns, new_turns in _select_window_turns(
                chunk["turns"], budget
            ):
                yield {
                    "conv_id": chunk["conv_id"],
                    **_build_window(context_turns, new_turns, tokenizer),
                }

    normalized = turns.select(
        *[col(name).cast("bigint") for name in ("conv_id", "turn")],
        *[
            make_valid_utf8(empty_if_null(name)).alias(name)
            for name in ("role", "text")
        ],
    )
    with_token_counts = stored(_map_rows(normalized, count_tokens, _TURN_SCHEMA))
    windows = _map_rows(
        _chunk_conversations(with_token_counts, budget),
        generate_windows,
        _WINDOW_SCHEMA,
    )
    return windows.withColumn("over_budget", size("input_ids") > budget.max_tokens)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums of formatted windows to verify that no text is lost or trained on twice.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each turn's role, newline,
    text, newline), `loss_chars` and `loss_sha256` (over the unescaped text under the loss mask),
    `formatted_chars` and `n_windows`. Windows are hashed incrementally in order, never collected.
    """

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            counts = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
            )
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for window in conv_windows:
                formatted = window["text"]
                counts["n_windows"] += 1
                counts["formatted_chars"] += len(formatted)
                for role, text in islice(
                    template.parse_turns(formatted), window["n_repeated"], None
                ):
                    counts["n_turns"] += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in window["loss_spans"]:
                    target = template.unescape(formatted[span["start"] : span["end"]])
                    counts["loss_chars"] += len(target)
                    loss_hash.update(target.encode())
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **counts, **digests}

    texts = windows.select("conv_id", "first_turn", "n_repeated", "text", "loss_spans")
    sorted_windows = texts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(sorted_windows, compute_digests, _DIGEST_SCHEMA)


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts, converting them in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(df, process_partition, schema)


def _chunk_conversations(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group each conversation's turns by the chunk they start in, preceded by context turns."""
    order_by = [isnull("turn"), "turn", "role", "text"]
    conversations = OrderedGroups(["conv_id"], order_by, sized_by=turns)
    with_offsets = conversations.scan(
        turns, number=row_number(), end=running_sum(col("n_tokens"))
    )
    turn = struct("number", "role", "text", "n_tokens")
    system_turn = when(col("role") == SYSTEM, turn)
    by_turn_number = OrderedGroups(["conv_id"], ["number"], sized_by=turns)
    with_offsets = by_turn_number.scan(with_offsets, system=last_before(system_turn))

    chunk_size = budget.max_tokens * budget.windows_per_chapter

    def get_chunk_index(token_offset: Column) -> Column:
        return call_function("div", token_offset, lit(chunk_size))

    start = col("end") - col("n_tokens")
    start_chunk = get_chunk_index(start)

    def assign_to_chunk(chunk: Column, content: Column, is_new: bool) -> Column:
        flagged = content.withField("is_new", lit(is_new))
        should_emit = content.isNotNull() & (lit(is_new) | (chunk > start_chunk))
        return when(
            should_emit, struct(chunk.alias("chapter"), flagged.alias("content"))
        )

    assignments = array(
        assign_to_chunk(start_chunk, turn, is_new=True),
        assign_to_chunk(
            get_chunk_index(start + budget.history_tokens), turn, is_new=False
        ),
        assign_to_chunk(
            get_chunk_index(col("end")), coalesce(system_turn, "system"), is_new=False
        ),
    )
    exploded = with_offsets.select("conv_id", inline(array_compact(assignments)))
    return exploded.groupBy("conv_id", "chapter").agg(
        sort_array(collect_set("content")).alias("turns")
    )


def _select_window_turns(
    turns: list[dict], budget: TokenBudget
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield the context turns and new turns for each window in a chunk."""
    prefix_sums = [0, *accumulate(turn["n_tokens"] for turn in turns)]
    system_indices = [i for i, turn in enumerate(turns) if turn["role"] == SYSTEM]
    first_new = sum(not turn["is_new"] for turn in turns)
    while first_new < len(turns):
        # A system turn supersedes the previous one, and earlier turns are excluded from history.
        latest_system = system_indices[: bisect_right(system_indices, first_new)][-1:]
        system_context = [turns[i] for i in latest_system if i < first_new]
        min_start = min(latest_system[0] + 1, first_new) if latest_system else 0
        available_tokens = (
            budget.max_tokens - 1 - sum(turn["n_tokens"] for turn in system_context)
        )

        history_tokens = min(
            budget.history_tokens, available_tokens - turns[first_new]["n_tokens"]
        )
        start = bisect_left(
            prefix_sums, prefix_sums[first_new] - history_tokens, min_start, first_new
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
            first_new + 1,
        )
        if end < len(turns):
            # End on an assistant turn if possible, so a prompt shares a window with its response.
            response_ends = (
                i
                for i in range(end, first_new, -1)
                if turns[i - 1]["role"] == ASSISTANT
            )
            end = next(response_ends, end)
        yield system_context + turns[start:first_new], turns[first_new:end]
        first_new = end


def _build_window(
    context_turns: list[dict], new_turns: list[dict], tokenizer: Tokenizer
) -> dict:
    segments = [Segment(template.BOS_TOKEN)]
    for turn in context_turns:
        segments += [
            Segment(segment.text)
            for segment in template.render_turn(turn["role"], turn["text"])
        ]
    for turn in new_turns:
        segments += template.render_turn(turn["role"], turn["text"])

    offset = 0
    loss_spans = []
    input_ids = []
    loss_mask = []
    for segment in segments:
        tokens = tokenizer.encode(segment)
        input_ids += tokens
        loss_mask += [segment.is_target] * len(tokens)
        if segment.is_target:
            loss_spans.append({"start": offset, "end": offset + len(segment.text)})
        offset += len(segment.text)
    return {
        "first_turn": new_turns[0]["number"],
        "n_repeated": len(context_turns),
        "text": "".join(segment.text for segment in segments),
        "loss_spans": loss_spans,
        "input_ids": input_ids,
        "loss_mask": loss_mask,
    }
