"""Default phrases and notice templates for license scanning."""

from __future__ import annotations

# Short phrases reported on any verbatim match, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices of common public licenses, mapped to their license labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This work is licensed under the GNU General Public License": "gpl",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy "
    "of this software and associated documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "All rights reserved": "reserved",
    "No part of this publication may be reproduced, distributed, or transmitted "
    "in any form or by any means": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
