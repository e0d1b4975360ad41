"""Phrases and notice templates used to detect common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice text and its licence ``label``. Of overlapping matches within a ``family``, only the best is kept."""

    label: str
    family: str
    text: str


# Exact-match phrases and their labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)
_GNU_KINDS = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS_KINDS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Short notices and the opening words of the published licence texts.
_NOTICES = {
    "mit": (
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0": ("CC0 1.0 Universal",),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        LicenseTemplate(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(label, "gnu", _GNU_GRANT.format(kind))
        for label, kind in _GNU_KINDS.items()
    ),
    *(
        LicenseTemplate(label, "gnu", f"licensed under the GNU {kind} Public License")
        for label, kind in _GNU_KINDS.items()
    ),
    *(
        LicenseTemplate(label, "gnu", f"SPDX-License-Identifier: {label}")
        for label in _GNU_KINDS
    ),
    *(
        LicenseTemplate(label, "cc", f"Licensed under {label}")
        for label in _CREATIVE_COMMONS_KINDS
    ),
    *(
        LicenseTemplate(label, "cc", f"Creative Commons {kind} License")
        for label, kind in _CREATIVE_COMMONS_KINDS.items()
    ),
)
