"""Strict JSON parsing on top of Spark's lenient `from_json`.

`from_json` ignores trailing content after the first value, and cannot distinguish `"true"` from `true`
when it reads a value as a string. These expressions handle both cases without leaving the JVM.
"""

TAG = "~"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_MARKER = "__end_of_json_text__"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one complete JSON object.

    The text is wrapped in an array with a sentinel as the second element. The parser only reaches
    the sentinel if the text is not truncated and has no trailing content.
    """
    wrapped = f"""concat('[', {text}, ',{{"{_END_MARKER}":true}}]')"""
    expected = f"array(named_struct('{_END_MARKER}', CAST(NULL AS BOOLEAN)), named_struct('{_END_MARKER}', true))"
    return f"(from_json({wrapped}, 'array<struct<{_END_MARKER}:boolean>>', {_STRICT_JSON_OPTIONS}) <=> {expected})"


def tag_strings(text: str) -> str:
    """Prefix every key and string value in valid JSON with `TAG`."""
    return f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"{TAG}$1"')"""


def untag_string(value: str) -> str:
    """Strip the `TAG` prefix from a tagged string, or return null if the value was not a JSON string."""
    return f"IF(startswith({value}, '{TAG}'), substring({value}, 2), NULL)"


def object_members(tagged_value: str) -> str:
    """Parse a JSON object into a map of tagged keys to string values, or return null for a non-object."""
    return f"IF(startswith({tagged_value}, '{{'), from_json({tagged_value}, 'map<string,string>'), NULL)"


def array_elements(tagged_value: str) -> str:
    """Parse a JSON array into an array of strings, or return null for a non-array."""
    return f"IF(startswith({tagged_value}, '['), from_json({tagged_value}, 'array<string>'), NULL)"


def get_member(members: str, key: str) -> str:
    """Look up `key` in a map with tagged keys. For duplicate keys, return the last value."""
    return f"try_element_at(filter(map_entries({members}), entry -> entry.key = '{TAG}{key}'), -1).value"
