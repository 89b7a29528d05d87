"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common names for each licence family, including SPDX identifiers.
NAMES = {
    "agpl": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3 license",
    ],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": [
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ]
    + ["CC BY 3.0", "CC BY 4.0", "CC BY license"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "CC BY-NC"]
    + [
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "gfdl": ["GNU Free Documentation License", "GFDL-1.3"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3 license",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0 Public Domain Dedication"],
}

# Standard sentences from each family's notice or licence text.
NOTICES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work is dedicated to the public domain.",
    ],
}

# Templates for stating that a named licence applies, followed by version suffixes for the name.
STATEMENT_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} International License.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
VERSION_SUFFIXES = [
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " 4.0",
    " v2",
    " or any later version",
]

# Licences outside the families above, used as examples of the unknown class.
OTHER_NAMES = [
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "Open Database License",
    "Open Government Licence",
    "zlib License",
]

# Sentences that share vocabulary with licences but are not licence statements.
HARD_NEGATIVES = [
    "Copyright law is the subject of this work.",
    "He is licensed to practise medicine in the state.",
    "Her driving license was renewed under the new rules.",
    "She studied at MIT and released a free version of the software.",
    "The Apache server was upgraded to version 2.0.",
    "The general public has rights, and all seats are reserved.",
    "The prisoner was released under the terms of the treaty.",
    "The pub lost its licence.",
    "Wir fahren mit dem Zug, und alle kommen mit.",
]
