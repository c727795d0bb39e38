"""Synthetic fleet data, sampled from small value sets to produce ties, duplicates and all kinds of invalid values."""

import json
import random
from datetime import timedelta

from fleetplace.schemas import IMPROVEMENTS, PLAN_METRICS
from tests.support import INF, NAN, at, make_csv_lines

REGIONS = [
    ("aldor-east-1", "north", 0.05, 1.0),
    ("aldor-east-2", "north", 0.05, 0.8),
    ("brenn-west-1", "south", 0.03125, 0.6),
    ("cayru-east-1", None, 0.0625, None),
    ("dovai-east-1", "south", None, 0.4),
    ("Éskel-1", "unknown", 0.125, NAN),
]
LATENCY_BANDS = [
    ("aldor-east-1", "aldor-east-2", 8.0, 64.0),
    ("aldor-east-2", "aldor-east-1", 16.0, 100.0),
    ("aldor-east-1", "brenn-west-1", 64.0, 128.0),
    ("brenn-west-1", "brenn-west-1", 1.0, 3.0),
    ("dovai-west-9", "aldor-east-1", 100.0, 200.0),
    ("Éskel-1", "cayru-east-1", 1.0, 2.0),
]
_CATALOG_IDS = [-3, 0, *range(1, 26), 2**63 - 1]
_OBSERVED_IDS = [*_CATALOG_IDS[:22], 2**63 - 1, 777, None, *[1] * 12]
_OBSERVED_REGIONS = [
    *(region[0] for region in REGIONS[:5]),
    *["aldor-east-1"] * 4,
    "ALDOR-EAST-1",
    "dovai-west-9",
    None,
]


def generate_tables(seed=7):
    pick = random.Random(seed).choice

    def make_timestamp(days, hours):
        timestamp = at("2025-03-01") + timedelta(days=pick(days), hours=pick(hours))
        return pick([timestamp] * 30 + [None])

    def make_service_row(service_id):
        name = pick(["api", "API", " api ", 'say "hi", twice', "größe\\", None])
        resources = pick([256, 512, -1, None]), pick(
            [0.5, 0.5, 2.0, 2.0, 0.0, INF, NAN, None]
        )
        return (
            service_id,
            name,
            *resources,
            pick([True, False, None]),
            pick([10, 10, 333, 4000, None]),
            pick([0, 3, None]),
        )

    def make_traffic_row():
        requests = pick([0, -1, 100, 100, 101, 102, 104, 104, 9000, -5000, None])
        timestamp = make_timestamp(range(36), [2, 2, 2.5, 6, 9, 22])
        return (
            pick(_OBSERVED_IDS),
            pick(_OBSERVED_REGIONS),
            pick([*range(-1, 12), 24, None]),
            requests,
            timestamp,
        )

    def make_latency_row():
        latency_ms = pick([8.0, 16.0, 64.0, 100.0, 128.0, 300.5, 0.0, -1.0, NAN, None])
        return (
            pick(_OBSERVED_REGIONS[1:]),
            pick(_OBSERVED_REGIONS),
            latency_ms,
            make_timestamp([7, 8], [0, 2.5, 3, 7.75, 12, 23]),
        )

    def make_placement_row():
        service_id = pick(_OBSERVED_IDS)
        region = (
            "brenn-west-1" if service_id in range(2, 9) else pick(_OBSERVED_REGIONS)
        )
        metrics = pick([10.0, 10.0, 12.5, 40.0, NAN, None]), pick(
            [0.0, 0.05, 0.0625, 1.0, 1.5, -0.5, NAN, None]
        )
        timestamp = make_timestamp(
            [7, 8, 9, 11, 26, 27, 30, 31, 33, 34], [0, 0, 2.5, 12]
        )
        return service_id, region, timestamp, pick([0, 1, 2, 5, None]), *metrics

    def make_plan_row():
        service_id = pick(_OBSERVED_IDS) or 25
        region = pick(_OBSERVED_REGIONS) or " aldor-east-1"
        return (
            service_id,
            region,
            pick(["incumbent", "incumbent", "wide", "Wide", 'draft "b", größer']),
        )

    counts = [1, 2, 2, 3, 5, 0, -1, None]
    sparse_traffic = [(22, "aldor-east-1", 9, -1, at("2025-03-09 02:00"))] * 2 + [
        (23, "Éskel-1", None, None, None)
    ]
    return {
        "services": [make_service_row(service_id) for service_id in _CATALOG_IDS],
        "traffic_patterns": [make_traffic_row() for _ in range(1500)] + sparse_traffic,
        "regional_latency": [make_latency_row() for _ in range(160)],
        "service_placement": [make_placement_row() for _ in range(700)]
        + [(24, None, at("2025-03-02"), 1, 5.0, 0.0)],
        "placement_plans": [make_plan_row() for _ in range(260)]
        + [(555, "nowhere", "idle")],
        "cloud_regions": REGIONS,
        "latency_bands": LATENCY_BANDS,
        "csv_lines": _build_delivery_lines(),
        "experiment_reports": list(enumerate(_build_report_texts())),
        "service_requirements": [
            (
                service_id,
                pick([64.0, 100.0, 1.0, 0.0, -1.0, NAN, INF, None]),
                *(pick(counts) for _ in range(2)),
            )
            for service_id in [*_CATALOG_IDS[3:], 777]
        ],
        "capacity_pools": [
            (
                pool_id,
                pick(_OBSERVED_REGIONS[:-1]),
                pick([8.0, 64.0, -1.0, NAN, INF, None]),
                pick([2**15, 2**16, -1, None]),
            )
            for pool_id in range(24)
        ],
    }


def _build_delivery_lines():
    # Many of these lines are deliberately malformed.
    return [
        *make_csv_lines(
            "a/services.csv",
            "services",
            "1,first,256,0.5,TRUE,10,0",
            '1,"second, ""quoted""",256,NaN,false,,0',
            "2,back\\slash ,512,2e0,False,333,3",
            '900,"",,,,,',
            ",nameless,1,1,true,1,1",
            "3,x,1,1,yes,1,1",
            "4,x,1,inf,true,1,1",
            '5,"unclosed,1,1,true,1,1',
        ),
        *make_csv_lines(
            "B/services.csv",
            "services",
            "2,sorts earlier,1,1.,true,1,1",
            "901,new,1,.5,true,1,1",
        ),
        *make_csv_lines(
            "a/traffic.csv",
            "traffic_patterns",
            "1,aldor-east-1,2,7,2025-03-09 02:30:00",
            "1,aldor-east-1,2,7,2025-03-09 02:30:00",
            '"900"," Aldor ","24","-007","2025-04-07"',
            "9223372036854775807,x,,5,",
            "9223372036854775808,x,1,5,2025-04-07",
            "",
            "service_id,region,hour,requests,timestamp",
            "1,x,+1,12k,2025-04-07",
            "1,x,1,7.5,2025-04-07",
            "1,x,1, 7,2025-04-07",
            "1,x,1,7,2025-02-29",
            "1,x,1,7,2025-04-07 24:00:00",
            "1,x,1,7,2025-04-07T01:00:00",
            "1,x,1,7",
            "1,x,1,7,2025-04-07,",
            " ",
            ",,,,",
        ),
        *make_csv_lines(
            "a/latency.csv",
            "regional_latency",
            'NaN,b"c,NaN,2024-02-29',
            'a,b,"3,5",2025-04-07',
            "a,b,-1E+2,",
        ),
        *make_csv_lines(
            "a/placement.csv",
            "service_placement",
            "1,aldor-east-1,2025-03-08,9,1.5,0.5",
            "1,aldor-east-1,2025-03-08 00:00:00,8,NaN,",
            "1,aldor-east-1,2025-03-09 02:30:00,7,2.5,1e-3",
            "900,brenn-west-1,2025-04-07,1,20,0",
            "1,,2025-03-08,1,1,1",
            "1,aldor-east-1,2025-03-08,1,41.2ms,1",
        ),
        *make_csv_lines("a/other.csv", "Services", "1,2", ""),
    ]


def _build_report_texts():
    def make_report(control_ms, treatment_ms, **extra):
        metrics = dict.fromkeys(PLAN_METRICS.names, 2.125) | {
            "strategy": "plan",
            "total_placement_pairs": 7,
        }
        return {
            "statistical_significance": {
                "t_statistic": NAN,
                "p_value": 0.25,
                "is_significant": False,
            },
            "control_metrics": metrics | {"avg_latency_ms": control_ms},
            "treatment_metrics": metrics | {"avg_latency_ms": treatment_ms},
            "improvements": dict(
                zip(IMPROVEMENTS.names, [1.5, NAN, None], strict=True)
            ),
            **extra,
        }

    valid_json = json.dumps(make_report(100.0, 99.0), indent=2)
    # The entries after the last valid report are deliberately malformed.
    return [
        "{}",
        json.dumps({"Control_Metrics": {"avg_latency_ms": 1.0}, "improvements": None}),
        json.dumps(make_report(0, 0)),
        json.dumps(make_report(NAN, 5.0)),
        json.dumps(make_report(0.375, 500, notes='}{"' * 5000)),
        f"\n {valid_json}\n",
        valid_json,
        valid_json[:-2],
        valid_json + " trailing",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "null",
        "",
        None,
    ]
