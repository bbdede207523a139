from chequered.cli import main

raise SystemExit(main())
