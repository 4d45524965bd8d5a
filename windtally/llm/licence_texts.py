"""Reference phrases used to train the licence classifier and validate its predictions."""

# Common licence names and aliases, by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-style license",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "mit": ("MIT License", "MIT licence", "MIT-style license", "Expat License"),
    "mpl": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "MPL 1.1",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense", "Creative Commons Zero"),
}

# Boilerplate sentences from licence texts and file headers, by family.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved",
        "Copyright. All rights reserved",
        "All rights reserved by the author",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ),
}

# Templates for licence grant statements; the placeholder is the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "Published under a {}; see the LICENSE file for details.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Licences outside the families above, used as training examples for the unknown class.
OTHER_NAMES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2",
    "European Union Public Licence",
    "Free Art License",
    "GNU Free Documentation License",
    "ISC License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Font License 1.1",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "EPL-2.0",
    "Zlib",
)

# Synthetic sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and now teaches software design.",
    "The Apache helicopter landed near the general hospital.",
    "He lost his driving license after the accident.",
    "The restaurant applied for a license to sell wine.",
    "A gnu is a large antelope of the open plains.",
    "The library is open to the general public, free of charge.",
    "All seats are reserved, and human rights are the topic.",
    "The album was released under a different name.",
    "This work is published in three volumes.",
    "Version 2.0 of the program is available for download.",
    "The House of Commons debated the creative industries.",
    "Only a licensed electrician may work under these conditions.",
    "You can obtain a copy of the file from the author.",
    "The source code of this project is distributed over many files.",
    "Copyright law has changed, as the following list shows.",
    "The engine has 250 cc and is made by a small firm.",
    "The country is governed under the terms of a treaty.",
    "Mozilla and BSD were mentioned in the documentation.",
)
