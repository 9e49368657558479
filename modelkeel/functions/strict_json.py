"""Strict JSON parsing that matches a web service's request validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_field(text: Column | str, field_name: str, data_type: str) -> Column:
    """Extract a field from a JSON object; return null unless the text is exactly one valid JSON object.

    ``from_json`` stops after the first value, so it accepts trailing garbage. To detect this, the text
    is wrapped in an array and followed by a sentinel derived from its hash. The sentinel is parsed as
    the second element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<`{field_name}`: {data_type}, _seal: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["_seal"] == sentinel),
            F.get(items, 0)[field_name],
        )

    # The single-element transform binds the parsed array to a lambda variable, so the JSON is parsed only once.
    return F.transform(F.array(parsed), extract_if_valid)[0]
