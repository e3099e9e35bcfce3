"""Notices of common public licences and their versions, by SPDX name.

Braces mark the words that tell a licence from its neighbours.  A name without a
version (``GPL``) or a number of clauses (``BSD``) stands for notices that leave it open.
The folder ``licences`` holds the whole texts of the longer licences.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

LEADS = ("Licensed under", "Released under", "Distributed under", "Available under", "Licensed under the",
         "under the terms of the", "This work is licensed under the")
#: Licences whose notice may leave the version open.
FAMILIES = frozenset(("AGPL", "BSD", "GPL", "LGPL"))

#: The names by which notices call a licence.
NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL"),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License, Version 2.0"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     "BSD 2-Clause Simplified License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     "BSD 3-Clause New or Revised License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License v. 2.0"),
    "GPL": ("GNU General Public License", "GNU GPL"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License 2.0", "MPL 2.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "Zlib": ("zlib License",),
}

#: Sentences from the licences themselves and from their standard headers.
SENTENCES = {
    "BSD": ("{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that "
            "the following conditions are met",),
    # The third clause, or its absence, follows the second.
    "BSD-2-Clause": ("in the documentation and/or other materials {provided with the distribution. This software is provided} by",),
    "BSD-3-Clause": tuple("in the documentation and/or other materials {provided with the distribution. " + third + "Neither the name} of"
                          for third in ("", "3. ", "(3) ", "c. ")),
    "CC0-1.0": ("{creativecommons.org/publicdomain/zero/1.0}",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, {provided that the above copyright notice and this permission notice appear} in all copies",),
    "MIT": ("Permission is hereby granted, free of charge, to {any person obtaining a copy} of this software and associated "
            "documentation files",),
    "Unlicense": ("This is {free and unencumbered software} released into the public domain",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for {any damages arising from the use of this software}",),
}

#: The titles of the licences whose whole texts are known.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: A licence's first words, by which a text that quotes only its beginning is known.
OPENING_WORDS = 30

GNU = {"AGPL-3.0": ("Affero General", "3"), "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
       "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def gnu_notices(name: str, kind: str, version: str) -> tuple[list[str], list[str]]:
    """Names and header sentences of a GNU licence."""
    short, full = name.split("-")[0], f"GNU {kind} Public License"
    names = [f"{who}{mid}{version}" for who in (full, f"GNU {short}", short) for mid in (", version ", " v", " ")] + [f"GNU {short}v{version}"]
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the {%s} of the License"
    return names, [header % f"{full} as published by the Free Software Foundation{either} version {version}" for either in (",", "; either")]


def whole_licence(name: str) -> tuple[str, str]:
    """The opening and the whole text of a licence, with its title marked."""
    text = " ".join(files(__package__).joinpath("licences", f"{name}.txt").read_text("utf-8").split())
    before, title, after = text.partition(TITLES[name])
    return f"{before}{{{title}}} {' '.join(after.split()[:OPENING_WORDS])}", f"{before}{{{title}}}{after}"


def common_notices() -> dict[str, tuple[str, ...]]:
    """Every licence's templates; names stand behind each lead, and in machine-readable tags."""
    names = {name: list(known) for name, known in NAMES.items()}
    texts = {name: list(known) for name, known in SENTENCES.items()}
    for name, (kind, version) in GNU.items():
        names[name], texts[name] = gnu_notices(name, kind, version)
    for (short, full), version in product(CREATIVE.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {full} {version}"]
        texts[f"CC-{short}-{version}"] = ["{creativecommons.org/licenses/%s/%s}" % (short.lower(), version)]
    for name in [*names, "MIT-0", "Unlicense"]:
        texts.setdefault(name, []).append("{SPDX-License-Identifier: %s}" % name)
        spelt = {n.replace("License", word) for n in names.get(name, []) for word in ("License", "Licence")}
        texts[name] += [f"{lead} {{{n}}}" for lead, n in product(LEADS, sorted(spelt))]
    for name in TITLES:
        texts.setdefault(name, []).extend(whole_licence(name))
    return {name: tuple(dict.fromkeys(known)) for name, known in texts.items()}
