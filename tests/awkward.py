"""A small random dataset with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted log lines.
"""

from datetime import datetime, timedelta
from itertools import cycle
from random import Random

from tests.builders import OPEN_VALID_TO, at, day, line, make_record

SENSORS = ["7", "7", "7", "7", "07", " 7", "9", "10", "11", "12", "13", "14", "", None]
EQUIPMENT = ["1", "1", "2", "3", "10", "01", "1 ", "ü", "", None]
NAMES = ["pump", "pump", "Pump", "", None, 'a "b",\r\nc\\', "￮", "\U0001f527"]
GROUPS = ["A", "A", "a", "A ", "", None]
LEVELS = ["ERROR"] * 8 + ["WARNING"] * 3 + ["error", "", None]
RUNS = [day(f"2020-{month:02}-01") for month in range(8, 13)]

_START_TIMES = [
    "2018-11-03 23:30",
    "2019-12-30 23:00",
    "2020-02-28 00:00",
    "2020-05-29 23:45",
]
_STEP_SECONDS = [0, 0, 1, 59, 120, 120.000001, 300, 600, 600.000001, 1800, 1800.5, 3600]
_LONG_STEP_SECONDS = [86_400, 172_800, 172_800.000001, 30 * 86_400]
_EDGE_CASE_READINGS = [
    "err",
    "ERR",
    "",
    "NaN",
    "2.5e2",
    "+.5",
    "5.",
    "-0.005",
    "1,895.50",
    "9" * 19,
    "0",
]
_EDGE_CASE_TIMES = [
    "",
    "2020-02-30",
    "2020-1-1 24:0:0",
    "12/11/2020",
    "2020-1-1T1:1:1",
    "2020-5-9 20:31",
]


def _generate_times(rng: Random, count: int) -> list[datetime]:
    times = []
    for start in _START_TIMES:
        time = at(start)
        for _ in range(count // len(_START_TIMES)):
            steps = _LONG_STEP_SECONDS if rng.random() < 0.02 else _STEP_SECONDS
            time += timedelta(seconds=rng.choice(steps))
            times.append(time)
    return times


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_history(rng: Random, times: list[datetime]) -> list[tuple]:
    def sample_reading(mean: float) -> float | None:
        return rng.choice([None, 0, mean * 40] + [rng.gauss(mean, 3)] * 30)

    def sample_run_date() -> str:
        return f"2020-0{rng.randint(1, 7)}-01"

    rows = [
        make_record(
            time if rng.random() > 0.03 else None,
            rng.choice(SENSORS),
            rng.choice(LEVELS),
            sample_reading(20),
            sample_reading(-990),
            sample_run_date(),
        )
        for time in times * 2
    ]
    stuck_sensor_rows = [
        make_record(
            time, "15", "ERROR", 5, rng.choice([1] * 6 + [2]), sample_run_date()
        )
        for time in times[::4]
    ]
    resent_rows = [
        make_record(row[0], row[2], row[1], row[3], row[4], sample_run_date())
        for row in rows[::9]
    ]
    return _with_duplicates(rng, rows + stuck_sensor_rows + resent_rows)


def _generate_line(rng: Random, time: datetime) -> str:
    unpadded = f"{time:%Y-%m}-{time.day} {time.hour}:{time.minute}:{time.second}"
    time_str = rng.choice(
        [unpadded] * 12 + [f"{time:%Y/%m/%d}", rng.choice(_EDGE_CASE_TIMES)]
    )
    temperature, vibration = (
        rng.choice([f"{rng.gauss(0, 40):.2f}"] * 5 + [rng.choice(_EDGE_CASE_READINGS)])
        for _ in range(2)
    )
    sensor = rng.choice(SENSORS) or "n/a"
    level = rng.choice(LEVELS) or ""
    full_line = line(time_str, sensor, level, temperature, vibration)
    truncated = full_line[: rng.randrange(len(full_line))]
    malformed = [
        truncated,
        full_line * 3,
        truncated + full_line,
        "",
        " \t",
        "\ufeffZeitüberschreitung",
    ]
    return rng.choice([full_line] * 30 + malformed)


def _generate_dimension(rng: Random, times: list[datetime]) -> list[tuple]:
    boundaries = sorted(
        rng.sample(sorted(set(times)), 12) + [at("2020-01-01"), at("2020-03-01")]
    )
    rows = []
    for equipment_id in ["1", "1", "2", "3", "10", "ü", "", "gone"]:
        name = rng.choice(NAMES)
        group = rng.choice(GROUPS)
        for start, next_start in zip(
            boundaries, boundaries[1:] + [OPEN_VALID_TO], strict=True
        ):
            if rng.random() < 0.25:
                name = rng.choice(NAMES)
                group = rng.choice(GROUPS)
            end = rng.choice(
                [next_start] * 8 + [rng.choice(boundaries + [OPEN_VALID_TO])] * 2
            )
            is_current = (end == OPEN_VALID_TO) != (rng.random() < 0.03)
            surrogate_key = f"{rng.getrandbits(128):032x}"
            if rng.random() > 0.15:
                updated_at = start if is_current else end
                rows.append(
                    (
                        surrogate_key,
                        equipment_id,
                        name,
                        group,
                        updated_at,
                        is_current,
                        start,
                        end,
                    )
                )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables. Each table delivered per run is missing one run date."""
    rng = Random(seed)
    times = _generate_times(rng, 600)
    export_times = [
        at("2019-01-01"),
        at("2020-08-01 01:00:00.250"),
        at("2020-08-01 01:00:00.250001"),
    ]
    snapshots = [
        (
            rng.choice(EQUIPMENT + ["new", "0", "123456789012345678", "9" * 19]),
            rng.choice(NAMES[:3] * 4 + NAMES),
            rng.choice(GROUPS),
            rng.choice(export_times + [at(f"{run} 02:00")] * 2),
            run,
        )
        for run in RUNS[:2] + RUNS[3:]
        for _ in range(14)
    ]
    sensor_ids = SENSORS[2:] * 2 + ["15", 'x,"y"\r\nz']
    sensor_pairs = [(rng.choice(EQUIPMENT), sensor) for sensor in sensor_ids]
    sensor_lists = [
        (*pair, run) for run in RUNS[1:] for pair in sensor_pairs if rng.random() < 0.8
    ]
    lines = [(_generate_line(rng, time), rng.choice(RUNS[:-1])) for time in times * 3]
    end_times = [None, *times[::99]]
    return {
        "equipment": _with_duplicates(rng, snapshots),
        "equipment_sensors": _with_duplicates(rng, sensor_lists),
        "failure_log": _with_duplicates(
            rng, lines + [(text, RUNS[3]) for text, _ in lines[::7]]
        ),
        "dim_equipment": _generate_dimension(rng, times),
        "failure_history": _generate_history(rng, times),
        "sensor_list_history": [
            (rng.choice(EQUIPMENT), sensor, run)
            for run in [time.date() for time in times[200::150]] + [RUNS[1]]
            for sensor in rng.choices(SENSORS, k=12)
        ],
        "repairs": [
            (
                repair_id,
                rng.choice(EQUIPMENT),
                start,
                rng.choice([start, *end_times]),
                part,
            )
            for repair_id, (start, part) in enumerate(
                zip(
                    [None, *times[::15], *times[::60]],
                    cycle(["seal", " SEAL", None, "", "Öl"]),
                )
            )
        ],
    }
