"""Registrations grouped into people, against a comparison of all pairs. All people here are made up."""

from __future__ import annotations

import random

import pytest

from basketlens.plans import people

COLUMNS = "customer_id string, first_name string, last_name string, email string, phone string"


def _edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        above, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def _name(row) -> str | None:
    return None if row[1] is None or row[2] is None else f"{row[1]} {row[2]}".strip().lower()


def _same_person(left, right) -> bool:
    emails = [(row[3] or "").strip().lower() for row in (left, right)]
    if emails[0] == emails[1] and len(emails[0].partition("@")[0]) and len(emails[0].partition("@")[2]):
        return True
    phones = ["".join(c for c in row[4] or "" if c.isdigit())[-10:] for row in (left, right)]
    names = [_name(left), _name(right)]
    return phones[0] == phones[1] and len(phones[0]) == 10 and None not in names and _edits(*names) <= 2


def _grouped(rows) -> dict[str, tuple[str, int]]:
    person = {row[0]: row[0] for row in rows}
    for i, left in enumerate(rows):
        for right in rows[:i]:
            if left[0] == right[0] or _same_person(left, right):
                low, high = sorted((person[left[0]], person[right[0]]))
                person = {own: low if now == high else now for own, now in person.items()}
    members = list(person.values())
    return {own: (now, members.count(now)) for own, now in person.items()}


@pytest.mark.parametrize("crowded", [1, 30], ids=["by shared letters", "all names of a phone"])
def test_same_people_as_comparing_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(people, "CROWDED_PHONE", crowded)
    random.seed(5)
    rows = []
    for number in range(160):
        first, last = random.choice(["Ana", "Anna", "Bo", " Al", "A", None]), "".join(random.choices("abé", k=random.randint(0, 6)))
        email = random.choice([None, "", "n/a", "@", "x@", " Ana@Shop.example ", "ana@shop.example", *[f"p{number}@shop.example"] * 20])
        phone = random.choice([None, "555-0100", *["+15550100100", "(555) 010-0100"] * 4, *[f"+1555{number:07}"] * 20])
        rows.append((f"C{number:04}", first, last, email, phone))
    rows += [("C0003", "Zoë", "Other", None, "5550100100"), *rows[:5]]
    found = people.duplicate_customers(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {row.registration_id: (row.person_id, row.registrations) for row in found} == _grouped(rows)
    assert len(found) == 160
