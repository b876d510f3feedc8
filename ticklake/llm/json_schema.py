"""Validate JSON values against a JSON Schema using column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.llm.frames import let

# Regexes that identify each type from a value's canonical JSON text.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^[-\d]",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_VALIDATION_KEYWORDS = {
    *(
        "type",
        "enum",
        "const",
        "anyOf",
        "pattern",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
    ),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}


def find_violations(
    value: Column, schema: Mapping, path: Column, is_exempt: Callable[[Column], Column]
) -> Column:
    """Return the ``schema`` violations of a variant ``value`` as ``"path keyword"`` strings.

    Validation is skipped for null values and values whose JSON text satisfies ``is_exempt``.
    Unsupported schema keywords raise ``ValueError``, so invalid values cannot pass silently.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )

    def validate(variant: Column) -> Column:
        text = F.to_json(variant)
        failures = _value_checks(variant, text, schema)
        if "anyOf" in schema:
            counts = (
                F.size(find_violations(variant, subschema, path, is_exempt))
                for subschema in schema["anyOf"]
            )
            failures["anyOf"] = F.array_min(F.array(*counts)) > 0
        violations = [
            F.array(
                *(
                    _report(failed, path, keyword)
                    for keyword, failed in failures.items()
                )
            )
        ]
        if "items" in schema:
            violations.append(
                _item_violations(variant, schema["items"], path, is_exempt)
            )
        if schema.keys() & {"properties", "required", "additionalProperties"}:
            fields = F.try_variant_get(variant, "$", "map<string, variant>")
            violations.append(
                let(
                    fields,
                    lambda field_map: _field_violations(
                        field_map, schema, path, is_exempt
                    ),
                )
            )
        all_violations = F.array_compact(
            F.flatten(F.array_compact(F.array(*violations)))
        )
        return F.when(text.isNotNull() & ~is_exempt(text), all_violations).otherwise(
            F.array()
        )

    return let(value, validate).cast("array<string>")


def _value_checks(value: Column, text: Column, schema: Mapping) -> dict[str, Column]:
    """Map each value-level keyword to a violation flag, which is null where it does not apply."""
    number = F.when(text.rlike(_TYPE_PATTERNS["number"]), text.try_cast("double"))
    string = F.when(text.rlike(_TYPE_PATTERNS["string"]), value.cast("string"))
    item_count = F.array_size(F.try_variant_get(value, "$", "array<variant>"))

    def matches_type(name: str) -> Column:
        matches_pattern = text.rlike(_TYPE_PATTERNS[name])
        return (
            matches_pattern & (number % 1 == 0)
            if name == "integer"
            else matches_pattern
        )

    def violates_enum(choices: list) -> Column:
        return ~text.isin(
            *(F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in choices)
        )

    def violates_type(names: str | list[str]) -> Column:
        return ~F.array_max(
            F.array(*map(matches_type, [names] if isinstance(names, str) else names))
        )

    checks = {
        "type": violates_type,
        "enum": violates_enum,
        "const": lambda expected: violates_enum([expected]),
        "pattern": lambda pattern: ~string.rlike(pattern),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "minLength": lambda min_length: F.length(string) < min_length,
        "maxLength": lambda max_length: F.length(string) > max_length,
        "minItems": lambda min_items: item_count < min_items,
        "maxItems": lambda max_items: item_count > max_items,
    }
    return {
        keyword: check(schema[keyword])
        for keyword, check in checks.items()
        if keyword in schema
    }


def _item_violations(
    value: Column, schema: Mapping, path: Column, is_exempt: Callable
) -> Column:
    def validate_item(item: Column, index: Column) -> Column:
        return find_violations(
            item, schema, F.format_string("%s[%d]", path, index), is_exempt
        )

    return F.flatten(
        F.transform(F.try_variant_get(value, "$", "array<variant>"), validate_item)
    )


def _field_violations(
    fields: Column, schema: Mapping, path: Column, is_exempt: Callable
) -> Column:
    def child_path(name: Column) -> Column:
        return F.concat(path, F.lit("."), name)

    def validate_additional_property(name: Column) -> Column:
        if additional_schema is False:
            return F.array(
                _report(F.lit(True), child_path(name), "additionalProperties")
            )
        return find_violations(
            fields[name], additional_schema, child_path(name), is_exempt
        )

    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    violations = [
        F.array(
            _report(
                ~F.map_contains_key(fields, name), child_path(F.lit(name)), "required"
            )
        )
        for name in schema.get("required", [])
    ]
    for name, subschema in properties.items():
        violations.append(
            find_violations(fields[name], subschema, child_path(F.lit(name)), is_exempt)
        )
    if additional_schema is not True:
        additional_names = F.filter(
            F.map_keys(fields), lambda name: ~name.isin(*properties)
        )
        violations.append(
            F.flatten(F.transform(additional_names, validate_additional_property))
        )
    return F.when(
        fields.isNotNull(), F.concat(F.array().cast("array<string>"), *violations)
    )


def _report(failed: Column, path: Column, keyword: str) -> Column:
    return F.when(failed, F.concat(path, F.lit(f" {keyword}")))
