"""Validate a JSON value against a JSON Schema in a single SQL expression.

Both are Spark variant columns, so every row can have its own schema. The following keywords are validated at any
depth:

* any value: type, enum, const, allOf, anyOf, oneOf and not;
* numbers: minimum, maximum, exclusiveMinimum, exclusiveMaximum and multipleOf;
* strings: minLength, maxLength and pattern, which is interpreted as a Java regular expression;
* arrays: items, minItems, maxItems and uniqueItems;
* objects: required, properties, additionalProperties, minProperties and maxProperties.

A ``$ref`` to a named part of the same document, such as ``#/$defs/stop``, replaces its schema with that part, so
schemas can be recursive. Validation fails closed: any other reference, a chained ``$ref``, a malformed pattern and
every keyword in ``UNSUPPORTED_KEYWORDS`` is reported as ``unchecked`` wherever it applies to a value.
"""

from __future__ import annotations

from wattledger.functions.sql import case_when, is_in, literal
from wattledger.functions.text import format_plain_decimal
from wattledger.llm.common.expressions import let

# JSON Schema keywords that can make a value invalid but are not implemented.
UNSUPPORTED_KEYWORDS = (
    "$ref",
    "$dynamicRef",
    "if",
    "prefixItems",
    "additionalItems",
    "unevaluatedItems",
    "contains",
    "patternProperties",
    "propertyNames",
    "unevaluatedProperties",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
)

# The failure condition of each choice keyword, in terms of how many alternatives the value matches.
_CHOICE_FAILURE_CONDITIONS = {
    "anyOf": "fitting = 0",
    "oneOf": "fitting != 1",
    "not": "fitting = 1",
}
_COMBINATOR_PATTERN = f'"(allOf|{"|".join(_CHOICE_FAILURE_CONDITIONS)})":'
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-+0-9.E]++|[^-+0-9.E"]++'

_FIELDS_TYPE = "MAP<STRING, VARIANT>"
_DECIMAL_TYPE = "DECIMAL(38, 18)"
# A branch identifies one alternative of one choice. It is null for nodes and violations outside any choice.
_BRANCH_TYPE = "STRUCT<choice: STRING, alternative: INT>"
_NODE_TYPE = f"STRUCT<path: STRING, value: VARIANT, schema: VARIANT, branch: {_BRANCH_TYPE}, hops: INT>"
_VIOLATION_TYPE = f"STRUCT<text: STRING, branch: {_BRANCH_TYPE}>"
_CHOICE_TYPE = (
    f"STRUCT<id: STRING, keyword: STRING, alternatives: INT, fault: {_VIOLATION_TYPE}>"
)
_STATE_TYPE = f"STRUCT<nodes: ARRAY<{_NODE_TYPE}>, faults: ARRAY<{_VIOLATION_TYPE}>, choices: ARRAY<{_CHOICE_TYPE}>>"


def parse_canonical_json(text: str) -> str:
    """Parse JSON text into a variant with normalized numbers, e.g. 1e2 becomes 100. Invalid JSON yields null."""
    normalized_token = f"IF(token RLIKE '^[-0-9].*E', {let(format_plain_decimal('amount'), amount='double(token)')}, token)"
    tokens = f"regexp_extract_all(to_json(as_given), {literal(_JSON_TOKEN_PATTERN)}, 0)"
    normalized_json = f"try_parse_json(array_join(transform({tokens}, token -> {normalized_token}), ''))"
    has_exponent = f"{text} RLIKE '[0-9][eE]|[0-9.]{{38}}'"
    return let(
        f"IF({has_exponent}, coalesce({normalized_json}, as_given), as_given)",
        as_given=f"try_parse_json({text})",
    )


def combinator_count(schema: str) -> str:
    """Count the combinators (allOf, anyOf, oneOf and not) in a schema."""
    return f"regexp_count(to_json({schema}), '{_COMBINATOR_PATTERN}')"


def schema_violations(
    value: str, schema: str, num_combinators: str | None = None
) -> str:
    """Build a sorted array of violations, such as ``$.stops[1].name: type``. It is empty for a null value or schema.

    The value is traversed breadth-first. Its depth is bounded by its number of opening brackets, and only a circular
    schema nests more combinators on one value than its ``combinator_count``, which can be passed in if known. Each
    violation is recorded against its branch. Choices are then resolved from the innermost outwards, and a failed choice
    becomes a violation of its enclosing branch.
    """
    inputs_not_null = f"{value} IS NOT NULL AND {schema} IS NOT NULL"
    root = f"filter(array(struct('$', {value}, {_resolve_ref(schema, schema)}, NULL, 0)), root -> {inputs_not_null})"
    levels = rf"sequence(1, (nvl(regexp_count(to_json({value}), r'[{{\[]'), 0) + 1) * (combinators + 1))"
    subschema_nodes = (
        f"IF(node.hops < combinators, {_subschema_nodes(schema)}, array())"
    )
    children = (
        f"IF(fields IS NULL AND elements IS NULL, array(), {_child_nodes(schema)})"
    )
    visit = _bind_value_parts(
        f"struct(concat({children}, {subschema_nodes}) AS below, {_node_violations()} AS faults)"
    )
    new_choices = f"flatten(transform(walk.nodes, (node, place) -> {_node_choices()}))"
    choices = f"IF(combinators = 0, walk.choices, concat(walk.choices, {new_choices}))"
    state = f"struct(flatten(visits.below), concat(walk.faults, flatten(visits.faults)), {choices})"
    next_state = let(
        f"CAST({state} AS {_STATE_TYPE})",
        visits=f"transform(walk.nodes, (node, place) -> {visit})",
    )
    step = f"(walk, level) -> IF(size(walk.nodes) = 0, walk, {next_state})"
    traversal = f"aggregate({levels}, CAST(struct({root}, array(), array()) AS {_STATE_TYPE}), {step}, walk -> {_resolve_choices()})"
    return let(
        traversal,
        combinators=f"coalesce({num_combinators or combinator_count(schema)}, 0)",
    )


def _resolve_choices() -> str:
    """Resolve all choices and return the violations that belong to no branch."""
    num_failed = "size(array_distinct(filter(faults, fault -> fault.branch.choice = choice.id).branch.alternative))"
    rules = case_when(
        (f"choice.keyword = '{keyword}'", condition)
        for keyword, condition in _CHOICE_FAILURE_CONDITIONS.items()
    )
    is_violated = let(rules, fitting=f"choice.alternatives - {num_failed}")
    resolve_choice = f"(faults, choice) -> IF({is_violated}, concat(faults, array(choice.fault)), faults)"
    violations = f"aggregate(reverse(walk.choices), walk.faults, {resolve_choice})"
    return f"sort_array(array_distinct(filter({violations}, fault -> fault.branch IS NULL).text))"


def _get_keyword(name: str, data_type: str) -> str:
    return f"try_variant_get(node.schema, '$.{name}', '{data_type}')"


def _get_numeric_keyword(name: str) -> str:
    """Get a keyword's value if numeric. Older drafts use boolean exclusive bounds, which must not be cast to 0 or 1."""
    return f"try_cast(to_json({_get_keyword(name, 'VARIANT')}) AS DOUBLE)"


def _resolve_ref(schema: str, root_schema: str) -> str:
    """Resolve the schema's ``$ref`` within ``root_schema``, falling back to the schema itself."""
    field = "replace(replace(segment, '~1', '/'), '~0', '~')"
    descend = f"(outer_part, segment) -> try_element_at(try_cast(outer_part AS {_FIELDS_TYPE}), {field})"
    segments = "filter(split(pointer, '/'), (segment, at) -> at > 0)"
    target = f"IF(pointer = '#' OR startswith(pointer, '#/'), aggregate({segments}, {root_schema}, {descend}), NULL)"
    pointer = """try_variant_get(stated, '$["$ref"]', 'STRING')"""
    return let(f"coalesce({target}, stated)", stated=schema, pointer=pointer)


def _bind_value_parts(body: str) -> str:
    """Bind the value's ``json``, ``kind``, ``fields`` (objects only) and ``elements`` (arrays only) in ``body``."""
    types_by_prefix = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return let(
        body,
        json="coalesce(to_json(node.value), 'null')",
        kind=case_when(
            [
                (f"startswith(json, '{prefix}')", f"'{name}'")
                for prefix, name in types_by_prefix.items()
            ],
            "'number'",
        ),
        fields=f"IF(kind = 'object', try_cast(node.value AS {_FIELDS_TYPE}), NULL)",
        elements="IF(kind = 'array', try_cast(node.value AS ARRAY<VARIANT>), NULL)",
    )


def _child_nodes(root_schema: str) -> str:
    """Build a child node for each field or element that has a subschema in the current node's schema."""

    def build_child(path: str, value: str, schema: str) -> str:
        return f"CAST(struct(node.path || {path}, {value}, {_resolve_ref(schema, root_schema)}, node.branch, 0) AS {_NODE_TYPE})"

    def get_fallback_schema(keyword: str, overriding_keyword: str) -> str:
        return f"IF({_get_keyword(overriding_keyword, 'VARIANT')} IS NULL, {_get_keyword(keyword, 'VARIANT')}, NULL)"

    field_schema = f"nvl(try_element_at(declared, field.key), {get_fallback_schema('additionalProperties', 'patternProperties')})"
    field_node = build_child("'.' || field.key", "field.value", field_schema)
    element_node = build_child(
        "'[' || at || ']'", "element", get_fallback_schema("items", "prefixItems")
    )
    field_nodes = f"transform(map_entries(fields), field -> {field_node})"
    children = f"coalesce({field_nodes}, transform(elements, (element, at) -> {element_node}), array())"
    return let(
        f"filter({children}, child -> child.schema IS NOT NULL)",
        declared=_get_keyword("properties", _FIELDS_TYPE),
    )


def _node_combinators() -> str:
    """List the node's combinators, each with its ``keyword``, a unique ``id`` and its ``schemas``."""
    schemas = {
        keyword: _get_keyword(keyword, "ARRAY<VARIANT>")
        for keyword in ("allOf", *_CHOICE_FAILURE_CONDITIONS)
    }
    schemas["not"] = (
        f"IF({_get_keyword('not', 'VARIANT')} IS NULL, NULL, array({_get_keyword('not', 'VARIANT')}))"
    )
    structs = ", ".join(
        f"struct('{keyword}' AS keyword, concat(level, '{keyword}', place) AS id, {subschemas} AS schemas)"
        for keyword, subschemas in schemas.items()
    )
    return f"filter(array({structs}), combination -> combination.schemas IS NOT NULL)"


def _subschema_nodes(root_schema: str) -> str:
    """Build nodes that pair the current node's value with each subschema of its combinators."""
    branch = f"IF(combination.keyword = 'allOf', node.branch, CAST(struct(combination.id, at) AS {_BRANCH_TYPE}))"
    schema = _resolve_ref("subschema", root_schema)
    node = f"CAST(struct(node.path, node.value, {schema}, {branch}, node.hops + 1) AS {_NODE_TYPE})"
    nodes = f"transform(combination.schemas, (subschema, at) -> {node})"
    return f"flatten(transform({_node_combinators()}, combination -> {nodes}))"


def _node_choices() -> str:
    violation = "struct(node.path || ': ' || one.keyword, node.branch)"
    choices = f"filter({_node_combinators()}, one -> one.keyword != 'allOf')"
    return f"transform({choices}, one -> CAST(struct(one.id, one.keyword, size(one.schemas), {violation}) AS {_CHOICE_TYPE}))"


def _node_violations() -> str:
    """List the node's own violations and unchecked keywords. Only keywords present in its schema are evaluated."""
    allowed_types = f"coalesce({_get_keyword('type', 'ARRAY<STRING>')}, array({_get_keyword('type', 'STRING')}))"
    pattern = _get_keyword("pattern", "STRING")
    is_integer = "nvl(number % 1 = 0, false) AND array_contains(allowed, 'integer')"
    remainder = f"try_mod(try_cast(json AS {_DECIMAL_TYPE}), {_get_keyword('multipleOf', _DECIMAL_TYPE)})"
    has_duplicates = "size(array_distinct(transform(elements, element -> to_json(element)))) < size(elements)"
    # Matching against a malformed pattern would fail the whole job.
    is_valid_pattern = (
        f"try_reflect('java.util.regex.Pattern', 'compile', {pattern}) IS NOT NULL"
    )
    failure_conditions = {
        "type": let(
            f"NOT (array_contains(allowed, kind) OR {is_integer})",
            allowed=allowed_types,
        ),
        "enum": f"NOT exists({_get_keyword('enum', 'ARRAY<VARIANT>')}, choice -> nvl(to_json(choice), 'null') = json)",
        "const": f"to_json({_get_keyword('const', 'VARIANT')}) != json",
        "minimum": f"number < {_get_keyword('minimum', 'DOUBLE')}",
        "maximum": f"number > {_get_keyword('maximum', 'DOUBLE')}",
        "exclusiveMinimum": f"number <= {_get_numeric_keyword('exclusiveMinimum')}",
        "exclusiveMaximum": f"number >= {_get_numeric_keyword('exclusiveMaximum')}",
        "multipleOf": f"kind = 'number' AND {remainder} != 0",
        "minLength": f"length(characters) < {_get_keyword('minLength', 'INT')}",
        "maxLength": f"length(characters) > {_get_keyword('maxLength', 'INT')}",
        "pattern": f"NOT regexp_like(characters, {pattern})",
        "minItems": f"array_size(elements) < {_get_keyword('minItems', 'INT')}",
        "maxItems": f"array_size(elements) > {_get_keyword('maxItems', 'INT')}",
        "uniqueItems": f"kind = 'array' AND {_get_keyword('uniqueItems', 'BOOLEAN')} <=> true AND {has_duplicates}",
        "minProperties": f"array_size(map_keys(fields)) < {_get_keyword('minProperties', 'INT')}",
        "maxProperties": f"array_size(map_keys(fields)) > {_get_keyword('maxProperties', 'INT')}",
    }
    missing_fields = f"filter({_get_keyword('required', 'ARRAY<STRING>')}, needed -> NOT array_contains(map_keys(fields), needed))"

    def build_violation(message: str, branch: str = "node.branch") -> str:
        return (
            f"CAST(struct(concat(node.path, {message}), {branch}) AS {_VIOLATION_TYPE})"
        )

    is_unchecked = f"{is_in('keyword', UNSUPPORTED_KEYWORDS)} OR keyword = 'pattern' AND NOT {is_valid_pattern}"
    is_violated = case_when(
        (f"keyword = '{keyword}'", condition)
        for keyword, condition in failure_conditions.items()
    )
    cases = [
        (is_unchecked, build_violation("': unchecked ', keyword", "NULL")),
        (is_violated, build_violation("': ', keyword")),
    ]
    keyword_violations = f"filter(transform(keywords, keyword -> {case_when(cases)}), fault -> fault IS NOT NULL)"
    required_violations = f"""coalesce(transform({missing_fields}, needed -> {build_violation("'.', needed, ': required'")}), array())"""
    false_schema_violations = f"""IF(to_json(node.schema) = 'false', array({build_violation("': not allowed'")}), array())"""
    return let(
        f"IF(keywords IS NULL, {false_schema_violations}, concat({keyword_violations}, IF(fields IS NULL, array(), {required_violations})))",
        keywords=f"map_keys(try_cast(node.schema AS {_FIELDS_TYPE}))",
        number="IF(kind = 'number', try_cast(json AS DOUBLE), NULL)",
        characters="IF(kind = 'string', try_cast(node.value AS STRING), NULL)",
    )
