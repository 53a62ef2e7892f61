"""Default license names and standard notices for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A license notice. ``text`` is fuzzy-matched, but a match must contain every key phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps phrases that mention a license family to that family's label.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maps each GNU license label to its name and version.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Maps each Creative Commons abbreviation to its full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(label: str, name: str, version: str) -> list[Notice]:
    header = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    key_phrases = (name, f"version {version}")
    return [
        Notice(label, header, key_phrases),
        Notice(label, f"licensed under the {name}, version {version}", key_phrases),
    ]


def _creative_commons_notices(abbreviation: str, full_name: str) -> list[Notice]:
    label = f"cc-{abbreviation.lower()}-4.0"
    short_form = f"CC {abbreviation} 4.0"
    long_form = f"Commons {full_name} 4.0"
    return [
        Notice(label, f"licensed under {short_form}", (short_form,)),
        Notice(
            label,
            f"licensed under a Creative {long_form} International License",
            (long_form,),
        ),
    ]


# Standard notice texts, labelled with their SPDX identifier where one exists.
NOTICES = (
    *(
        notice
        for label, gnu in _GNU_LICENSES.items()
        for notice in _gnu_notices(label, *gnu)
    ),
    *(
        notice
        for names in _CREATIVE_COMMONS.items()
        for notice in _creative_commons_notices(*names)
    ),
    Notice(
        "apache-2.0",
        "licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice("mit", "released under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Notice("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
