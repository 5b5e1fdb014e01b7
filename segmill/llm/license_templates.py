"""Training data for the license scanner: the public names and standard notices of common license families."""

from typing import NamedTuple

# Family label for texts that grant no rights.
PROPRIETARY = "proprietary"


class LicenseFamily(NamedTuple):
    """The ``names`` used to refer to a license family and the standard ``notices`` its licenses prescribe."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_family(title: str, abbreviation: str, *versions: str) -> LicenseFamily:
    names = [f"GNU {title}", f"GNU {abbreviation}", title, f"{abbreviation} License"]
    for version in versions:
        names += [
            f"GNU {title}, version {version}",
            f"{abbreviation}-{float(version)}",
            f"{abbreviation}v{version}",
        ]
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation"
    )
    return LicenseFamily(tuple(names), (notice,))


def _build_creative_commons_family(code: str, title: str) -> LicenseFamily:
    names = [
        f"Creative Commons {title}",
        f"Creative Commons {title} 4.0 International License",
    ]
    names += [f"CC {code} {version}" for version in ("2.0", "3.0", "4.0")]
    return LicenseFamily(
        (
            *names,
            f"CC {code} license",
            f"creativecommons.org/licenses/{code.lower()}/4.0",
        )
    )


LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
            "except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the "
            'License is distributed on an "AS IS" BASIS',
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    "Zlib": LicenseFamily(
        ("zlib License", "zlib/libpng License"),
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial "
            "applications, and to alter it and redistribute it freely",
            "SPDX-License-Identifier: Zlib",
        ),
    ),
    "Boost": LicenseFamily(
        ("Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0")
    ),
    "Artistic": LicenseFamily(
        (
            "Perl Artistic License",
            "Artistic License 2.0",
            "Artistic-1.0",
            "Artistic-2.0",
        )
    ),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-1.0", "EPL-2.0")
    ),
    "CDDL": LicenseFamily(
        ("Common Development and Distribution License", "CDDL-1.0", "CDDL-1.1")
    ),
    "EUPL": LicenseFamily(
        (
            "European Union Public Licence",
            "European Union Public License",
            "EUPL-1.1",
            "EUPL-1.2",
        )
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL", "2", "3"),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", "2.1", "3"),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", "3"),
    "GFDL": LicenseFamily(
        ("GNU Free Documentation License", "GNU FDL", "GFDL-1.2", "GFDL-1.3"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the "
            "GNU Free Documentation License",
        ),
    ),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        (
            "CC0 1.0",
            "CC0 Public Domain Dedication",
            "Creative Commons Zero",
            "Unlicense",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        ("proprietary license", "End User License Agreement"),
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Common phrasings that grant a license by name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)

# Sentences that use licensing vocabulary but do not refer to any known license family.
HARD_NEGATIVES = (
    "You need a license to drive on a public road.",
    "The general public may use the library free of charge.",
    "The prisoner was released under the terms of the agreement.",
    "All seats are reserved, and all passengers have the same rights.",
    "They studied at MIT and work on free software.",
    "The Apache server was updated to version 2.0 of the program.",
    "Permission to land was granted in writing.",
    "The House of Commons praised the creative work of the foundation.",
    "This domain is not available to the public.",
    "The GNU compiler and the Mozilla browser are included in this project.",
    "Attribution of the painting is by no means certain.",
    *(
        template.format(name)
        for template in GRANT_TEMPLATES
        for name in ("Example License", "Other Public License 1.0")
    ),
)
