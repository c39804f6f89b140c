"""Reference texts for detecting common licences, as ``(label, text)`` pairs."""

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Short notices, and the opening sentences of the public licence texts and their standard headers.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl-2", "GNU Lesser General Public License, version 2"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mpl-2", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
