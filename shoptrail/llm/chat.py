"""Format conversations as training text, with a loss mask over the spans to train on."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.corpus import read_corpus_table, sanitize_text
from shoptrail.llm.template_compiler import Message, Output, compile_template

TURNS_PER_SLICE = 1_024
PART_BYTES = 1 << 20
ROWS_PER_BATCH = 256
_MESSAGE_BYTES = 64

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "first_message", "n_messages"), pa.int64())
    | {"text": pa.string(), "loss_spans": _SPANS_TYPE}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, the control strings that delimit its turns, and the values of its variables."""

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(
        default_factory=lambda: {"add_generation_prompt": False}
    )

    def __post_init__(self) -> None:
        if not self.control_strings or any(
            len(marker) < 2 or "\\" in marker for marker in self.control_strings
        ):
            raise ValueError(
                "control strings need two or more characters, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string, ignoring case."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        )
        return re.compile("|".join([r"\\", *first_char_patterns]), re.IGNORECASE)


TAGGED = ChatFormat(
    """
    {%- for message in messages -%}
        <turn>{{ message.role }}<text>
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        </turn>{{ '\\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
    """,
    ("<turn>", "<text>", "</turn>"),
)
# This format includes the end marker in the loss mask so that the model learns to stop.
CHATML = ChatFormat(
    """
    {%- for message in messages -%}
        {{ '<|im_start|>' + message['role'] + '\\n' }}
        {%- if message['role'] == 'assistant' -%}
            {% generation %}{{ message['content'] }}<|im_end|>{% endgeneration %}
        {%- else -%}
            {{ message['content'] }}<|im_end|>
        {%- endif -%}
        {{ '\\n' }}
    {%- endfor -%}
    {{ '<|im_start|>assistant\\n' if add_generation_prompt -}}
    """,
    ("<|im_start|>", "<|im_end|>"),
)
FORMATS = {"tagged": TAGGED, "chatml": CHATML}
_TAGGED_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def unescape(text: str) -> str:
    """Undo ``ChatFormat.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = TAGGED
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping role and text first.

    Returns ``conv_id``, ``first_message``, ``n_messages``, ``text`` and ``loss_spans`` (code point offsets). Each
    conversation is one row unless it exceeds ``PART_BYTES`` or crosses a multiple of ``TURNS_PER_SLICE``. It is then
    split into several rows, rendered in different tasks; concatenate their texts in ``first_message`` order.

    A null role or text is treated as empty. Every row is a message, ordered by turn, role and text, null turns last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    template = compile_template(chat_format.template, chat_format.constants)

    def render_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, first_message, total_messages, messages in _rows(batches):
            output = Output()
            for index, message in enumerate(messages, first_message):
                role = chat_format.escape(message["role"])
                content = chat_format.escape(message["text"])
                template.render(Message(role, content, index, total_messages), output)
            yield conv_id, first_message, len(messages), "".join(
                output.pieces
            ), output.spans

    return _split_conversations(turns).mapInArrow(
        lambda batches: _to_record_batches(render_parts(batches), _PARTS_SCHEMA),
        from_arrow_schema(_PARTS_SCHEMA),
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse ``TAGGED`` conversations and compute checksums of their turns and of the text in their loss spans.

    Hashing is sequential, so a conversation's parts stream through a single task, one part at a time.
    """

    def compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_rows(batches), lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                parsed_turns = [
                    f"{unescape(role)}\n{unescape(content)}\n"
                    for role, content in _TAGGED_TURN.findall(text)
                ]
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                turns_hash.update("".join(parsed_turns).encode())
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_message"
    )
    parts = sorted_parts.select("conv_id", "text", "loss_spans")
    return parts.mapInArrow(
        lambda batches: _to_record_batches(compute_checksums(batches), _AUDIT_SCHEMA),
        from_arrow_schema(_AUDIT_SCHEMA),
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, style: str = "tagged"
) -> DataFrame:
    """Format every conversation for training, in the ``tagged`` or ``chatml`` style."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), FORMATS[style]
    )


def _split_conversations(turns: DataFrame) -> DataFrame:
    """Split conversations into bounded ``messages`` chunks with start index ``first`` and conversation size ``total``."""
    turn = F.col("turn").cast("long")
    turn_slice = F.coalesce(
        F.call_function("div", turn, F.lit(TURNS_PER_SLICE)), F.lit(2**63 - 1)
    )
    text_columns = [sanitize_text(name).alias(name) for name in ("role", "text")]
    slice_key = F.struct(
        F.col("conv_id").cast("long").alias("conv_id"), turn_slice.alias("slice")
    )
    turns = turns.select(slice_key.alias("key"), turn.alias("turn"), *text_columns)

    conversation_window = Window.partitionBy("key.conv_id")
    slice_counts = turns.groupBy("key").count()
    slice_counts = slice_counts.select(
        "key",
        (
            F.sum("count").over(conversation_window.orderBy("key.slice"))
            - F.col("count")
        ).alias("before"),
        F.sum("count").over(conversation_window).alias("total"),
    )
    slice_window = (
        Window.partitionBy("key")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size_bytes = F.octet_length("text") + _MESSAGE_BYTES
    return (
        turns.withColumn("place", F.row_number().over(slice_window) - 1)
        .withColumn(
            "part",
            F.floor((F.sum(size_bytes).over(slice_window) - size_bytes) / PART_BYTES),
        )
        .groupBy("key", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "messages"
            )
        )
        .join(slice_counts, "key")
        .select(
            "key.conv_id",
            (F.col("before") + F.col("messages.place")[0]).alias("first"),
            "total",
            "messages",
        )
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
