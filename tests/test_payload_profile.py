import json
import re
from collections import Counter, defaultdict

from ludomart import schemas
from ludomart.quality.payloads import profile_payloads
from ludomart.sources.export import ExportReader
from tests.builders import make_df, response
from tests.compare import assert_rows_equal

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json(value, path="$"):
    if isinstance(value, dict):
        children = [
            ("." + re.sub(r"\A[0-9]+\Z", "*", key), child)
            for key, child in value.items()
        ]
    else:
        children = [("[]", child) for child in value] if isinstance(value, list) else []
    for segment, child in children:
        yield path + segment, JSON_TYPE_NAMES.get(type(child), "number")
        yield from walk_json(child, path + segment)


def parse_response_body(row):
    try:
        return json.loads(row.body or "") if row.status == 200 else None
    except ValueError:
        return None


def test_payload_profile_matches_python_reference(spark, sample_dir):
    # Synthetic response bodies written for this test.
    bodies = [
        '{"a":1,"a":[[1e400,"1",null],{"":{"7":true,"7x":{}}}],"\\u00e9\\"":"{}"}',
        "{}",
        "[1]",
    ]
    export = ExportReader(spark, sample_dir)
    response_dfs = [export.api_responses.read(), export.list_responses.read()]
    response_dfs.append(
        make_df(
            spark, schemas.API_RESPONSES, [response("odd", 1, body) for body in bodies]
        )
    )

    document_counts = Counter()
    path_counts = defaultdict(list)
    path_types = defaultdict(set)
    for row in (row for df in response_dfs for row in df.collect()):
        if isinstance(document := parse_response_body(row), dict):
            source_day = row.source, row.fetched_at.date()
            document_counts[source_day] += 1
            for (path, json_type), count in Counter(walk_json(document)).items():
                path_counts[*source_day, path, json_type].append(count)
                path_types[*source_day, path] |= {json_type} - {"null"}
    assert_rows_equal(
        profile_payloads(*response_dfs),
        [
            (
                *key,
                sum(counts),
                len(counts),
                len(counts) / document_counts[key[:2]],
                len(path_types[key[:3]]) > 1,
            )
            for key, counts in path_counts.items()
        ],
    )
