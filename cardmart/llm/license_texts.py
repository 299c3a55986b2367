"""License notice texts used to train the license classifier."""

# License names and aliases by family.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ),
    "ISC": ("ISC License",),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3", "GPL"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "Public-Domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
}

# Format strings for notices that cite a license by name.
CITATIONS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}, version 2 or later.",
    "This project is published under the {}, version 3. See the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
)

# SPDX license identifiers by family.
SPDX_IDS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "Public-Domain": ("CC0-1.0", "Unlicense"),
}

# Sentences from the standard license headers, by family.
STANDARD_SENTENCES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Licenses outside the supported families, labeled as the unknown class.
OTHER_NAMES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "Artistic License 2.0",
    "Boost Software License",
    "Open Government Licence",
    "Open Database License",
    "GNU Free Documentation License",
    "SIL Open Font License",
    "same license",
    "following license",
)

# Ordinary sentences that share vocabulary with notices, also labeled as the unknown class.
HARD_NEGATIVES = (
    "The trucker lost their license and was released under supervision.",
    "They studied at MIT and later worked on free software.",
    "The Apache web server was updated to version 2.4.",
    "The general public is not admitted without permission.",
    "All seats are reserved for members with voting rights.",
    "The restaurant is licensed under state law to serve wine.",
    "Creative work thrives where the commons are shared.",
    "The domain of this function is the set of all real numbers.",
    "GNU tools and BSD tools differ in their options.",
    "The new Mozilla browser was released in version 3.0.",
    "Please cc the author, and see the file for details.",
    "This work is published in the international edition.",
)
