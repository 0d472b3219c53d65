"""Small input tables made up mostly of edge cases.

All rows are synthetic, and the malformed timestamps, names and JSON are intentional.
Keys and timestamps have low cardinality, so duplicates and ties are common. The dates cover a leap
day, a month boundary, and the start of daylight saving time in New York.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from itertools import count

DATES = ["20240124", "20240125", "20240309", "20240310"]
HISTORY_DATES = [
    f"{datetime(2024, 2, 22) + timedelta(days):%Y%m%d}" for days in range(18)
]
INVALID_DATES = ["20240230", "240110", "", "2024/3/1", "00000101", " 20240309"]
TRAINS = ["00001", "00002", "00003", "00004", "00005", "00012"]
EDGE_CASE_TRAINS = ["12", "00012 ", "", "?"]
STATIONS = ["서울", "서울", "서울", "가람", "나루", "다솜"]
EDGE_CASE_STATIONS = [
    None,
    "",
    "서울 ",
    unicodedata.normalize("NFD", "서울"),
    "긴" * 51,
    "🚆" * 50,
    'a"\\\n',
]
DISCONNECTED_STATIONS = ["섬하나", "섬둘", "섬셋", "ｚ섬", "𝒛섬"]
LINES = ["가선", "가선", "나선", "다선", "", None]
EDGE_CASE_TIMES = [
    None,
    "",
    "미정",
    "20240309051300",
    "2024-03-09T05:13",
    "2024-03-09 05:13:59",
    "2024-03-09 25:13:00.0",
    "2024-03-09 24:00:00.0",
    "2024-02-30 10:00:00.0",
    "2024-03-09 10:75:00.0",
    "2024-03-09 10:00:60.0",
    "2024-03-09 7:45:00",
    "abcdefghijklmnop",
    "2024-03-09 -1:30:00",
    "2024-03-09 1a:00:00.0",
    "2024-03-09 10:00:00.0000000",
    "2024-03-09 10:00:00.0\n",
    "관제 확인 뒤에 시각을 다시 알릴 예정",
]
STATUSES = [
    "출발 2시간전 (대기중)",
    "곧 출발 (탑승 마감)",
    "운행 중 (5%진행 , 약 9분 후 도착예정)",
    "운행 중 (9%진행 , 약 5분 후 도착예정)",
    "도착 완료 (0분 전)",
    "시각 정보 없음",
    None,
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "ping",
    "42",
    "null",
    '"{}"',
    "[]",
    '[{"trn_no": "1"}]',
    "<html/>",
]
