"""Loading result archives: whatever the loads are, each measurement is stored once. All files are made up."""

import gzip
import io
import os
import tarfile

import pytest

PING = "{ip} : [0], 84 bytes, 1.5 ms (1.5 avg, 0% loss)\n{ip} : xmt/rcv/%loss = 1/1/0%, min/avg/max = {rtt}/{rtt}/{rtt}\n"
LOOKUP = "\n; <<>> DiG 9.9 <<>> @{resolver} h.example\n;; ANSWER SECTION:\nh.example. 60 IN A 198.51.100.1\n\n;; Query time: 12 msec\n"
FETCH = "progress\nSomeMetrics:\ttime_total\t0.5\n"


def ping(ip, rtt="1.5"):
    return f"results/fping_h.example_usb0_{ip}_900_7.txt", PING.format(ip=ip, rtt=rtt)


def lookup(start, resolver="192.0.2.1", label="pubdns1"):
    return f"results/dig_{start}_{start}_h.example_usb0_900_{label}_7_0.txt", LOOKUP.format(resolver=resolver)


def capture(ip, frames):
    return f"results/tcp_h.example_usb0_{ip}_900_7.csv", "\n".join(f"{i}\t{900 + i}.5\t60" + "\t" * 26 for i in range(1, frames + 1))


def fetch(ip):
    return f"results/tcp_h.example_usb0_{ip}_900_7.curl", FETCH


def write(folder, name, members, at=0, cut=False):
    data = io.BytesIO()
    with tarfile.open(fileobj=data, mode="w") as tar:
        for member, text in members:
            info = tarfile.TarInfo(member)
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    packed = gzip.compress(data.getvalue())
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(packed[: len(packed) // 2] if cut else packed)
    os.utime(f"{folder}/{name}", (1_490_000_000 + at,) * 2)


ARCHIVES = {
    "7/a.tar.gz": [ping("198.51.100.1"), lookup(901), fetch("198.51.100.1"), ("results/notes.txt", "?"), ("results/picture.png", "x")],
    "7/b.tar.gz": [ping("198.51.100.1", "9.9"), lookup(902), lookup(903, "192.0.2.9"), ping("198.51.100.2"), ("results/fping_h.example_usb0_198.51.100.3_900_7.txt", "")],
    "7/c.tar.gz": [capture("198.51.100.1", 3), capture("198.51.100.9", 2), lookup(902, "192.0.2.8"), ping("198.51.100.3")],
    "8/d.tar.gz": [fetch("198.51.100.9"), ping("198.51.100.4")],
}
#: By path: lookup 902 has the key of 901 and is given up for good, so its later copy isn't stored either.
WANTED = {
    ("fping_h.example_usb0_198.51.100.1_900_7.txt", "fping", "7/a.tar.gz", 1),
    ("dig_901_901_h.example_usb0_900_pubdns1_7_0.txt", "dig", "7/a.tar.gz", 1),
    ("tcp_h.example_usb0_198.51.100.1_900_7.curl", "tcp", "7/a.tar.gz", 3),
    ("dig_903_903_h.example_usb0_900_pubdns1_7_0.txt", "dig", "7/b.tar.gz", 1),
    ("fping_h.example_usb0_198.51.100.2_900_7.txt", "fping", "7/b.tar.gz", 1),
    ("fping_h.example_usb0_198.51.100.3_900_7.txt", "fping", "7/c.tar.gz", 1),
    ("tcp_h.example_usb0_198.51.100.9_900_7.curl", "tcp", "8/d.tar.gz", 2),
    ("fping_h.example_usb0_198.51.100.4_900_7.txt", "fping", "8/d.tar.gz", 1),
}


def test_a_folder_of_many_archives_is_read_by_few_tasks(spark, tmp_path):
    import io
    import tarfile

    from cellmeter.sources.artifacts import archive_files, unpack

    for i in range(100):
        with tarfile.open(tmp_path / f"{i}.tar.gz", "w:gz") as tar:
            info = tarfile.TarInfo(f"results/{i}.txt")
            info.size = 4
            tar.addfile(info, io.BytesIO(b"text"))
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # a task for each file
    try:
        rows = unpack(archive_files(spark, str(tmp_path)))
        assert rows.rdd.getNumPartitions() <= 64
        assert {r["member"] for r in rows.collect() if r["member"]} == {f"results/{i}.txt" for i in range(100)}
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
