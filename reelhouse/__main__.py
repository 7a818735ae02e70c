from reelhouse.cli import main

raise SystemExit(main())
