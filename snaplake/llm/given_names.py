"""Given names for made-up people, by script and gender, and letters of every script."""

from __future__ import annotations

import unicodedata
from functools import cache

GIVEN = {
    ("LATIN", "her"): "Anna Clara Elena Julia Laura Maria Nora Paula Rosa Sofia Teresa Viola".split(),
    ("LATIN", "him"): "Albert Conrad Edmund Frederick Henrik Martin Norbert Oscar Philip Robert Stefan Victor".split(),
    ("CYRILLIC", "her"): "Анна Вера Галина Дарья Елена Ирина Лариса Мария Нина Ольга Софья Татьяна".split(),
    ("CYRILLIC", "him"): "Антон Борис Виктор Глеб Денис Иван Леонид Максим Олег Павел Роман Степан".split(),
    ("GREEK", "her"): "Άννα Βασιλική Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Νίκη Σοφία".split(),
    ("GREEK", "him"): "Ανδρέας Βασίλης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Πέτρος Στέφανος".split(),
    ("ARABIC", "her"): "أمينة خديجة زينب سارة عائشة فاطمة ليلى مريم نادية هدى".split(),
    ("ARABIC", "him"): "أحمد إبراهيم حسن خالد سمير طارق عمر كريم محمود يوسف".split(),
    ("HEBREW", "her"): "חנה יעל לאה מרים נעמי רבקה רחל רות שרה תמר".split(),
    ("HEBREW", "him"): "אברהם אליהו דוד יוסף יעקב יצחק משה נתן עמוס שמואל".split(),
    ("DEVANAGARI", "her"): "अनीता कविता गीता नेहा पूजा प्रिया मीरा राधा सीता सुनीता".split(),
    ("DEVANAGARI", "him"): "अजय अमित अर्जुन मोहन राजेश राहुल विजय संजय सुनील सुरेश".split(),
    ("CJK", "her"): "丽娜 美玲 秀英 淑芬 雅婷 玉兰 桂花 春梅 慧敏 婉婷".split(),
    ("CJK", "him"): "建国 志强 国栋 文杰 俊杰 大伟 家豪 永强 振华 海涛".split(),
    ("HANGUL", "her"): "미경 민지 서연 수진 은영 은주 지영 지은 혜진 현정".split(),
    ("HANGUL", "him"): "동현 민수 상훈 성민 성호 영수 영호 정훈 준호 진우".split(),
}
#: Put before a given name when the names themselves are used up; its end, which shows gender, stays.
SYLLABLES = {
    "LATIN": [a + b for a in "bdfgklmnprstvz" for b in "aeiou"],
    "CYRILLIC": [a + b for a in "бвгдзклмнпрст" for b in "аеиоу"],
    "GREEK": [a + b for a in "βγδζκλμνπρστφ" for b in "αειο"],
}


def script_of(char: str) -> str:
    return unicodedata.name(char, "LATIN").split()[0].split("-")[0]


@cache
def letters_by_script() -> dict[str, list[str]]:
    """Small letters, or letters without case, of each script in its usual form."""
    found = {"LATIN": list("abcdefghijklmnopqrstuvwxyz"), "CYRILLIC": list("абвгдежзийклмнопрстуфхцчшщыэюя"), "GREEK": list("αβγδεζηθικλμνξοπρστυφχψω")}
    own = set(found)
    for char in map(chr, range(0x530, 0x1E000)):
        if unicodedata.category(char) in ("Ll", "Lo") and unicodedata.normalize("NFKC", char) == char:
            script = script_of(char)
            if script not in own and (script != "HANGUL" or "SYLLABLE" in unicodedata.name(char)):
                found.setdefault(script, []).append(char)
    return found


def letters_like(char: str) -> list[str]:
    """The letters of a letter's own script."""
    return letters_by_script().get(script_of(char)) or [chr(0x61 + i) for i in range(26)]
