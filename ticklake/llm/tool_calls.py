"""Format tool-calling conversations using only built-in Spark functions.

An assistant calls a tool by including the following anywhere in its text::

    <tool_call>{"id": "c2", "name": "convert", "arguments": {"amount": {"$ref": "c1"}}}</tool_call>

``{"$ref": ID}`` references the result of another call. ``arguments`` may also be a JSON-encoded
string. A result is a message with the ``tool`` role whose text is::

    {"tool_call_id": "c2", "content": ...}
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.once import with_pushdown_barrier
from ticklake.llm.frames import let, store
from ticklake.llm.json_schema import find_violations

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_REFERENCE_PATTERN = r'\{"\$ref":("[^"\\]*+(?:\\.[^"\\]*+)*+")\}'


def format_tool_chats(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link, order and validate tool calls and results, and serialize each message as canonical JSON.

    ``messages_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``tool_schemas`` maps each tool
    to the JSON Schema of its arguments. Returns one row per distinct message, so that no
    conversation has to fit in one task:

    - ``conv_id``, ``turn``, ``role``, and ``place``, the sort key within a conversation. A message's
      calls are listed in dependency order, and otherwise in their original order. Their results
      immediately follow the message in the same order, regardless of where they were logged.
    - ``json``: the message as compact JSON with recursively sorted keys.
    - ``problems``: sorted validation errors. Call errors are prefixed with the call id:
      ``malformed_call``, ``unknown_tool``, a violated schema keyword, ``cycle``,
      ``unknown_reference`` (no such call so far), ``duplicate_id`` and ``missing_result``. Result
      errors are ``malformed_result``, ``orphan_result``, ``duplicate_result`` and ``early_result``.

    Invalid messages are not dropped. The first call and the first result with a given id are linked;
    other results stay at their turn. Calls that are in or depend on a cycle come last, and a
    malformed call is kept as ``raw`` text. Null ids form one conversation, null turns sort first,
    and ties within a turn are broken by a hash. A null text or role is null in the JSON. Duplicate
    rows are removed, other columns are ignored, and empty input produces empty output.
    """
    parsed_df = store(
        _parse_messages(
            messages_df.select("conv_id", "turn", "role", "text"), tool_schemas
        ),
        "messages",
    )

    def build_join_key(call_id_col: str) -> Column:
        return F.struct("conv_id", F.col(call_id_col).alias("call_id")).alias("link")

    calls_df = parsed_df.select(
        "conv_id", "at", F.posexplode("calls").alias("step", "call")
    )
    calls_df = calls_df.select("conv_id", "at", "step", "call.*")
    results_df = parsed_df.filter(F.isnotnull("answers")).select(
        "conv_id", "at", build_join_key("answers")
    )
    first_calls_df = calls_df.filter(F.isnotnull("id")).groupBy(build_join_key("id"))
    first_calls_df = first_calls_df.agg(F.min(F.struct("at", "step")).alias("called"))
    first_results_df = results_df.groupBy("link").agg(F.min("at").alias("answered"))
    links_df = store(
        first_calls_df.join(first_results_df.hint("shuffle_hash"), "link", "left"),
        "links",
    )

    # Look up each use of a call id once, whether it is a call, a reference or a result.
    references_df = calls_df.withColumn("needed", F.explode("needs"))
    id_usages = [
        calls_df.filter(F.isnotnull("id")).select(
            "conv_id", "at", "step", "id", build_join_key("id")
        ),
        references_df.select("conv_id", "at", "id", build_join_key("needed")),
    ]
    id_usages = (
        id_usages[0].unionByName(id_usages[1], True).unionByName(results_df, True)
    )
    is_result = F.isnull("id")
    is_call = F.isnotnull("step")
    position = F.col("at")
    result_error = (
        F.when(F.isnull("called"), "orphan_result")
        .when(position != F.col("answered"), "duplicate_result")
        .when(position["turn"] < F.col("called.at.turn"), "early_result")
    )
    call_error = (
        F.when(is_call & (F.struct("at", "step") != F.col("called")), "duplicate_id")
        .when(is_call & F.isnull("answered"), "missing_result")
        .when(
            ~is_call & (F.isnull("called") | (F.col("called.at") > position)),
            "unknown_reference",
        )
    )
    error = F.when(is_result, result_error).otherwise(
        F.concat("id", F.lit(": "), call_error)
    )
    # Filter out valid calls and references (nearly all of them), since they need no annotation.
    relevant_df = id_usages.join(links_df, "link", "left").filter(
        is_result | error.isNotNull()
    )
    message_key = F.struct("conv_id", "at").alias("message")
    annotations_df = relevant_df.groupBy(message_key).agg(
        F.collect_set(error).alias("link_problems"),
        F.min(
            F.when(is_result & (position == F.col("answered")), F.col("called"))
        ).alias("called"),
    )

    # Duplicate rows do not affect links, so deduplicate here, in the only shuffle of message text.
    deduped_df = parsed_df.select(
        message_key, "role", "json", "problems"
    ).dropDuplicates(["message"])
    annotated_df = deduped_df.join(
        store(annotations_df, "notes"), "message", "left"
    ).select("*", "message.*")
    anchor = F.coalesce("called.at", "at")
    step = F.coalesce(F.col("called.step") + 1, F.lit(0))
    sort_key = F.struct(
        anchor["turn"].alias("turn"), anchor["tie"].alias("tie"), step.alias("step")
    )
    errors = F.array_sort(
        F.array_union("problems", F.coalesce("link_problems", F.array()))
    )
    output_df = annotated_df.withColumns({"place": sort_key, "problems": errors})
    return output_df.select("conv_id", "at.turn", "role", "place", "json", "problems")


def _parse_messages(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Parse, validate and serialize each message independently of the rest of its conversation."""
    text, role = F.col("text"), F.col("role")
    raw_calls = F.when(
        role == "assistant", F.regexp_extract_all(text, F.lit(_TOOL_CALL_PATTERN), 1)
    )
    calls = F.transform(
        F.coalesce(raw_calls, F.array()), lambda call: _parse_call(call, tool_schemas)
    )
    result = F.when(role == "tool", F.try_parse_json(text))
    df = messages_df.select(
        "*",
        with_pushdown_barrier(
            {"calls": let(calls, _sort_topologically), "result": result}
        ),
    )

    tool_call_id = _get_string_field(F.col("result"), "tool_call_id")
    has_calls = F.size("calls") > 0
    stripped_text = F.when(
        has_calls,
        F.btrim(F.regexp_replace(text, _TOOL_CALL_PATTERN, ""), F.lit(" \t\r\n")),
    )
    content = F.when(
        tool_call_id.isNotNull(), F.to_json(_get_field(F.col("result"), "content"))
    )
    content = content.otherwise(_to_json_string(stripped_text.otherwise(text)))
    calls_json = F.concat(F.lit("["), F.array_join("calls.json", ","), F.lit("]"))
    canonical_json = _to_json_object(
        content=F.coalesce(content, F.lit("null")),
        role=F.coalesce(_to_json_string(role), F.lit("null")),
        tool_call_id=_to_json_string(tool_call_id),
        tool_calls=F.when(has_calls, calls_json),
    )
    result_error = F.when((role == "tool") & tool_call_id.isNull(), "malformed_result")
    return df.select(
        "conv_id",
        "role",
        F.struct("turn", F.xxhash64(role, F.isnull(role), text).alias("tie")).alias(
            "at"
        ),
        F.transform("calls", lambda call: call.dropFields("json", "problems")).alias(
            "calls"
        ),
        tool_call_id.alias("answers"),
        canonical_json.alias("json"),
        F.array_compact(
            F.array_append(F.flatten("calls.problems"), result_error)
        ).alias("problems"),
    )


def _parse_call(raw_call: Column, tool_schemas: Mapping[str, Mapping]) -> Column:
    """Parse a call into a struct of ``id``, ``needs`` (dependency ids), ``json`` and ``problems``."""

    def extract_fields(call: Column) -> Column:
        decoded_arguments = F.try_parse_json(_get_string_field(call, "arguments"))
        arguments = F.coalesce(
            decoded_arguments, _get_field(call, "arguments"), F.parse_json(F.lit("{}"))
        )
        string_fields = (
            _get_string_field(call, key).alias(key) for key in ("id", "name")
        )
        return F.struct(*string_fields, arguments.alias("arguments"))

    def validate_and_serialize(call: Column) -> Column:
        arguments = F.to_json(call["arguments"])
        root = F.lit("$")
        violations = (
            F.when(
                call["name"] == name,
                find_violations(call["arguments"], schema, root, _is_reference),
            )
            for name, schema in tool_schemas.items()
        )
        errors = F.coalesce(*violations, F.lit(["unknown_tool"]))
        references = F.array_distinct(
            F.regexp_extract_all(arguments, F.lit(_REFERENCE_PATTERN), 1)
        )
        well_formed = _build_call_struct(
            call["id"],
            F.transform(
                references, lambda quoted_id: F.parse_json(quoted_id).cast("string")
            ),
            _to_json_object(
                arguments=arguments,
                id=_to_json_string(call["id"]),
                name=_to_json_string(call["name"]),
            ),
            F.transform(errors, lambda error: F.concat(call["id"], F.lit(": "), error)),
        )
        raw_json = _to_json_object(raw=_to_json_string(raw_call))
        malformed = _build_call_struct(
            F.lit(None), F.array(), raw_json, F.lit(["?: malformed_call"])
        )
        return F.when(
            call["id"].isNotNull() & call["name"].isNotNull(), well_formed
        ).otherwise(malformed)

    return let(let(F.try_parse_json(raw_call), extract_fields), validate_and_serialize)


def _sort_topologically(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm, repeatedly emitting those with no pending dependencies."""

    def advance(state: Column, _: Column) -> Column:
        def emit_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call["needs"], pending_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            pending = F.filter(state["waiting"], is_blocked)
            return _build_sort_state(
                F.concat(state["done"], ready), pending, F.size(ready) > 0
            )

        next_state = let(F.array_compact(state["waiting"]["id"]), emit_ready_calls)
        return F.when(state["moving"], next_state).otherwise(state)

    def add_cycle_error(call: Column) -> Column:
        cycle_error = F.concat(call["id"], F.lit(": cycle"))
        return call.withField("problems", F.array_append(call["problems"], cycle_error))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.transform(state["waiting"], add_cycle_error))

    return F.aggregate(
        calls,
        _build_sort_state(F.slice(calls, 1, 0), calls, F.lit(True)),
        advance,
        finish,
    )


def _build_sort_state(done: Column, pending: Column, made_progress: Column) -> Column:
    return F.struct(
        done.alias("done"), pending.alias("waiting"), made_progress.alias("moving")
    )


def _build_call_struct(*values: Column) -> Column:
    names = ["id", "needs", "json", "problems"]
    return F.struct(*(value.alias(name) for value, name in zip(values, names)))


def _is_reference(text: Column) -> Column:
    return text.rlike(rf"^{_REFERENCE_PATTERN}\z")


def _get_field(value: Column, key: str) -> Column:
    return F.try_variant_get(value, f"$.{key}", "variant")


def _get_string_field(value: Column, key: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    field = _get_field(value, key)
    return F.when(F.to_json(field).startswith('"'), field.cast("string"))


def _to_json_string(text: Column) -> Column:
    """Encode text as a JSON string, preserving nulls."""
    return F.when(text.isNotNull(), F.btrim(F.to_json(F.array(text)), F.lit("[]")))


def _to_json_object(**members: Column) -> Column:
    """Build a JSON object from JSON-encoded ``members``, sorting keys and omitting null columns."""
    pairs = (F.concat(F.lit(f'"{key}":'), members[key]) for key in sorted(members))
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))
