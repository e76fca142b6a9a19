"""License names, notices and grants that the license scan looks for."""

from __future__ import annotations

#: Names of licenses by label. The longest name at a place counts: "CC BY-NC" does not name CC BY.
NAMES = {
    "mit": ("MIT",),
    "mit-0": ("MIT-0", "MIT No Attribution"),
    "apache": ("Apache",),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "lgpl": (
        "GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License",
        "GNU LGPL", "LGPL", "LGPLv2", "LGPLv3",
    ),
    "agpl": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "gfdl": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "bsd": ("BSD",),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD", "FreeBSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "bsd-4-clause": ("BSD 4-Clause", "4-Clause BSD", "Original BSD"),
    "0bsd": ("0BSD", "Zero-Clause BSD", "BSD Zero Clause"),
    "isc": ("ISC",),
    "mpl": ("Mozilla Public License", "MPL"),
    "epl": ("Eclipse Public License", "EPL"),
    "eupl": ("European Union Public Licence", "European Union Public License", "EUPL"),
    "cddl": ("Common Development and Distribution License", "CDDL"),
    "cpl": ("Common Public License",),
    "ms-pl": ("Microsoft Public License", "MS-PL"),
    "artistic": ("Artistic License", "Artistic"),
    "boost": ("Boost Software License", "Boost", "BSL-1.0"),
    "zlib": ("zlib/libpng", "zlib"),
    "unlicense": ("Unlicense",),
    "wtfpl": ("Do What The Fuck You Want To Public License", "WTFPL"),
    "python": ("Python Software Foundation License", "PSF License", "PSF-2.0"),
    "postgresql": ("PostgreSQL",),
    "ofl": ("SIL Open Font License", "Open Font License", "OFL"),
    "odbl": ("Open Database License", "Open Data Commons Open Database License", "ODbL"),
    "odc-by": ("Open Data Commons Attribution License", "ODC-BY"),
    "pddl": ("Public Domain Dedication and License", "PDDL"),
    "ogl": ("Open Government Licence", "Open Government License", "OGL"),
    "cc0": ("CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "cc-by": ("CC BY", "Creative Commons Attribution", "Creative Commons BY"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike", "Creative Commons BY-SA"),
    "cc-by-nd": (
        "CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-No Derivative Works", "Creative Commons BY-ND",
    ),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial", "Creative Commons BY-NC"),
    "cc-by-nc-sa": (
        "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-Share Alike", "Creative Commons Attribution-Non-Commercial-ShareAlike",
        "Creative Commons Attribution-Non-Commercial-Share Alike", "Creative Commons BY-NC-SA",
    ),
    "cc-by-nc-nd": (
        "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-NoDerivs", "Creative Commons Attribution-Non-Commercial-NoDerivatives",
        "Creative Commons Attribution-Non-Commercial-NoDerivs", "Creative Commons Attribution-Noncommercial-No Derivative Works",
        "Creative Commons BY-NC-ND",
    ),
}

_VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "shared")


def _notices(name: str) -> tuple[str, ...]:
    """Ways to put something under a license."""
    full = name if name.lower().endswith(("license", "licence")) else f"{name} License"
    return (f"Released under the {full}", f"SPDX-License-Identifier: {name}", *(f"{verb} under {name}" for verb in _VERBS))


#: Sentences that grant a license or are set at the top of files, by label.
GRANTS = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files, to deal in the Software without restriction",
    "apache-grant": "You may not use this file except in compliance with the License."
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation",
    "lgpl-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU Affero General Public License as published by the Free Software Foundation",
    "gfdl-grant": "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation;"
    " with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    " If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "epl-grant": "This program and the accompanying materials are made available under the terms of the"
    " Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "cddl-grant": "The contents of this file are subject to the terms of the Common Development and Distribution"
    " License (the License). You may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain the above copyright"
    " notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the"
    " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution.",
    "bsd-3-clause-grant": "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written permission.",
    "bsd-4-clause-grant": "All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    " The software is provided \"as is\" and the author disclaims all warranties with regard to this software including"
    " all implied warranties of merchantability and fitness.",
    "postgresql-grant": "Permission to use, copy, modify, and distribute this software and its documentation for any"
    " purpose, without fee, and without a written agreement is hereby granted, provided that the above copyright notice"
    " and this paragraph and the following two paragraphs appear in all copies.",
    "zlib-grant": "This software is provided 'as-is', without any express or implied warranty. In no event will the"
    " authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to"
    " use this software for any purpose, including commercial applications, and to alter it and redistribute it freely,"
    " subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
    " software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display,"
    " distribute, execute, and transmit the Software, and to prepare derivative works of the Software",
    "unlicense-grant": "This is free and unencumbered software released into the public domain. Anyone is free to copy,"
    " modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled"
    " binary, for any purpose, commercial or non-commercial, and by any means.",
    "wtfpl-grant": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document,"
    " and changing it is allowed as long as the name is changed. You just do what the fuck you want to.",
    "ofl-grant": "This Font Software is licensed under the SIL Open Font License, Version 1.1."
    " This license is copied below, and is also available with a FAQ at",
    "cc0-grant": "To the extent possible under law, the author has waived all copyright and related or neighboring"
    " rights to this work.",
}

#: All wordings that give a label.
TEMPLATES = {f"{label}-notice": tuple(t for name in names for t in _notices(name)) for label, names in NAMES.items()} | {
    label: (text,) for label, text in GRANTS.items()
}
TEMPLATES["apache-notice"] += ("Licensed under the Apache License, Version 2.0.",)
TEMPLATES["gpl-notice"] += ("This work is licensed under the GNU General Public License, version 3.",)
