"""Telemetry from log files and from live streams, in any number of loads. All lines are made up."""

import datetime as dt
import random

from cellmeter.plans import load
from cellmeter.streaming import live


def sample(ts, operator="A", interface="usb0"):
    return f'{{"Timestamp": {ts}, "InterfaceName": "{interface}", "Operator": "{operator}"}}'


def test_log_folders_account_for_every_line(spark, tmp_path):
    folder, steps, once = tmp_path / "logs", str(tmp_path / "steps"), str(tmp_path / "once")
    folder.mkdir()
    files = {
        "metadata_7_1.txt": [sample(1), "", sample(2, "B"), "{broken", sample(2, "C")],
        "metadata_7_2.txt": [sample(2, "D"), sample(3), '{"InterfaceName": "usb0"}'],
        "metadata_8_1.txt": ["nothing"],
    }
    wanted = {("metadata_7_1.txt", 7, 5, 2, 1, 2), ("metadata_7_2.txt", 7, 3, 1, 1, 1), ("metadata_8_1.txt", 8, 1, 0, 0, 1)}

    def result(out):
        counts = load.log_table(spark, out, "log_files", load.LOG_FILES).select("log_file", "node_id", "lines", "stored", "repeated", "rejected")
        samples = load.log_table(spark, out, "modem_samples", "ts double, operator string").select("ts", "operator")
        return {tuple(r) for r in counts.collect()}, sorted(tuple(r) for r in samples.collect())

    for name, lines in files.items():
        (folder / name).write_text("".join(line + "\n" for line in lines))
        load.load_log_folder(spark, str(folder), steps)
    load.load_log_folder(spark, str(folder), once)
    load.load_log_folder(spark, str(folder), once)
    assert result(steps) == result(once) == (wanted, [(1.0, "A"), (2.0, "B"), (3.0, "A")])
    aside = load.log_table(spark, once, "telemetry_quarantine", "log_file string, line_no int, reason string")
    assert {(r["log_file"][9:12], r["line_no"], r["reason"]) for r in aside.collect()} == {("7_1", 2, "json"), ("7_1", 4, "json"), ("7_2", 3, "key"), ("8_1", 1, "json")}
